"""Tests that per-word encoding matches the tokenizers library and that token files round-trip."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.llm.texts import (
    create_documents_df,
    sort_in_corpus_order,
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
    unpack_token_ids,
)
from turnout.llm import token_files, tokens
from turnout.llm.tokens import Encoder, tokenizer_file

WORD_TOKENIZER = "word_bpe_49k.json"
TOKENIZER_FILES = ["byte_bpe_50k.json", WORD_TOKENIZER]

EDGE_CASE_FRAGMENTS = [
    *"aZéÉİßΣж你🙂19 '.,!<|>\n\t\r\v\x00\x1c\x7f\x85\xa0́  　×²",
    *["'s", "'ll", "  ", " the", "ab\x00", "<|endoftext|>", "<|startoftext|>"],
]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("vocabulary", TOKENIZER_FILES)
@pytest.mark.parametrize("remembered_bytes", [200, 1 << 20])
def test_encoder_matches_reference_tokenizer_on_edge_cases(
    monkeypatch, vocabulary, remembered_bytes
):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", remembered_bytes)
    encoder = Encoder(Path(tokenizer_file(vocabulary)).read_text(), 7)
    rng = random.Random(0)
    assert encode_texts(encoder, ["", ""]) == [[7], [7]]
    for _ in range(4):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(20)))
            for _ in range(1500)
        ]
        assert encode_texts(encoder, texts) == [
            [*get_reference_token_ids(text, vocabulary), 7] for text in texts
        ]


@pytest.mark.parametrize("vocabulary", TOKENIZER_FILES)
def test_encoder_tokenizes_each_distinct_word_once(monkeypatch, vocabulary):
    encoder = Encoder(Path(tokenizer_file(vocabulary)).read_text(), 7)
    cache_misses = []
    tokenize = encoder._ask_library
    monkeypatch.setattr(
        encoder,
        "_ask_library",
        lambda words: cache_misses.extend(words.tolist()) or tokenize(words),
    )
    for _ in range(2):
        encode_texts(encoder, ["tea, café, café, café"])
    assert cache_misses == [b"tea", b",", " café".encode()]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(tokenizer_file(TOKENIZER_FILES[0])).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one,two\nthree"
    expected = Tokenizer.from_str(json.dumps(config)).encode(text).ids
    assert encode_texts(Encoder(json.dumps(config), 7), [text]) == [[*expected, 7]]


@pytest.mark.parametrize(("plane_bits", "count"), [(8, 4), (1, 32)])
@pytest.mark.parametrize("n_ids", [1, 7, 8, 1001])
def test_plane_encoding_round_trips(plane_bits, count, n_ids):
    ids = np.random.default_rng(n_ids).integers(0, 2**32, n_ids).astype("<u4")
    planes = token_files.encode_planes(ids, plane_bits)
    assert len(planes) == count
    assert token_files.decode_planes(planes, n_ids).tolist() == ids.tolist()


def test_decoding_corrupt_plane_raises():
    planes = token_files.encode_planes(np.arange(100, dtype="<u4"), 8)
    # Flip one bit to simulate corruption.
    planes[0] = planes[0][:20] + bytes([planes[0][20] ^ 1]) + planes[0][21:]
    with pytest.raises(zstandard.ZstdError):
        token_files.decode_planes(planes, 100)


@pytest.mark.parametrize("plane_bits", [8, 1])
def test_token_files_round_trip_all_documents_in_order(spark, tmp_path, plane_bits):
    rows = [
        (7 * seed % 40, generate_text(seed, 5 * seed)) for seed in range(40)
    ] + make_edge_case_rows()
    path = str(tmp_path / "tokens")
    docs_df = create_documents_df(spark, rows)
    token_files.write_token_files(
        docs_df, path, tokenizer_file(WORD_TOKENIZER), 2, 500, plane_bits
    )

    stream, expected = [], []
    for doc_id, text in sort_in_corpus_order(rows):
        ids = [*get_reference_token_ids(text, WORD_TOKENIZER), 2]
        expected.append((doc_id, len(stream), len(ids), ids))
        stream += ids
    actual = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [(*row[:3], unpack_token_ids(row.ids)) for row in actual] == expected

    index = token_files.read_chunk_index(spark, path).orderBy("start").collect()
    assert [entry.start + entry.n_ids for entry in index] == [
        e.start for e in index[1:]
    ] + [len(stream)]
    assert all(a.n_ids == 500 for a, b in zip(index, index[1:]) if a.shard == b.shard)
    for start, end in (
        (1234, 2500),
        (1, len(stream) + 9),
        (len(stream), len(stream) + 9),
    ):
        assert (
            token_files.read_token_range(spark, path, start, end).tolist()
            == stream[start:end]
        )


def test_write_token_files_allows_empty_input_and_rejects_overwrite(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(
        create_documents_df(spark, []), path, tokenizer_file(WORD_TOKENIZER), 2
    )
    assert token_files.read_token_files(spark, path).collect() == []
    with pytest.raises(Exception, match="already exists"):
        token_files.write_token_files(
            create_documents_df(spark, []), path, tokenizer_file(WORD_TOKENIZER), 2
        )
