"""Tests comparing the named queries with reference implementations on the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.llm import (
    test_chat,
    test_jaccard_join,
    test_line_dedup,
    test_packing,
    test_quality,
    test_secret_scan,
    test_substring_dedup,
)
from tests.llm.texts import get_reference_token_ids
from turnout.llm import queries
from turnout.llm.shingle_sets import Similarity
from turnout.sources.dataset import table_path


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(table_path(data_dir, name), columns=list(columns))
    return sorted(zip(*arrow_table.to_pydict().values()))


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def docs(sample):
    return table(sample, "documents", "doc_id", "text")


def test_packed_pieces(spark, sample, docs):
    ids_by_doc = {
        doc_id: [*get_reference_token_ids(text, "byte_bpe_50k.json"), 1]
        for doc_id, text in docs
    }
    pieces = queries.packed_pieces(spark, sample).collect()
    packed_counts = Counter()
    for piece in sorted(pieces):
        assert piece.start == packed_counts[piece.doc_id]
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == crc32(
            ids_by_doc[piece.doc_id][piece.start : packed_counts[piece.doc_id]]
        )
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert np.mean(test_packing.validate_sequence_lengths(pieces)) > 0.99 * 2048


def test_deduplicated_lines(spark, sample, docs):
    reference_rows = test_line_dedup.brute_force(docs, 2)
    expected = [
        (*counts, sha256(text.encode()).hexdigest()) for *counts, text in reference_rows
    ]
    assert collect_sorted_rows(queries.deduplicated_lines(spark, sample)) == expected


def test_found_secrets(spark, sample, docs):
    for (doc_id, text), row in zip(
        docs, collect_sorted_rows(queries.found_secrets(spark, sample)), strict=True
    ):
        pattern_spans = [
            span for span in test_secret_scan.brute_force(text) if span[0] != "entropy"
        ]
        serialized_spans = [":".join(map(str, span)) for span in pattern_spans]
        counts = [
            sum(span[0] == kind for span in pattern_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[:5] == (
            doc_id,
            *counts,
            sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(row[5].split(","))
        assert pattern_spans or not row[5]


def test_quality_verdicts(spark, sample, docs):
    actual = collect_sorted_rows(queries.quality_verdicts(spark, sample))
    assert [row[:7] for row in actual] == [
        (doc_id, *test_quality.brute_force(text)[:6]) for doc_id, text in docs
    ]
    kept_by_doc = {row[0]: row[7] for row in actual if not row[6]}
    labels = [
        label
        for label in table(sample, "labels", "doc_id", "quality", "toxic")
        if label[0] in kept_by_doc
    ]
    assert (
        np.mean(
            [
                kept_by_doc[doc_id]
                for doc_id, quality, toxic in labels
                if quality and not toxic
            ]
        )
        >= 0.95
    )
    assert (
        np.mean([kept_by_doc[doc_id] for doc_id, quality, _ in labels if not quality])
        < 0.7
    )


def test_removed_repeats(spark, samples):
    data_dir = str(samples / "sf0.001")
    reference_rows = test_substring_dedup.brute_force(
        table(data_dir, "documents", "doc_id", "text"), 200
    )
    assert collect_sorted_rows(queries.removed_repeats(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_rows
    ]


def test_near_duplicates(spark, sample, docs):
    _, expected = test_jaccard_join.brute_force(docs, Similarity(3, 90))
    assert collect_sorted_rows(queries.near_duplicates(spark, sample)) == expected


def test_chat_perspectives(spark, sample):
    turns = table(sample, "conversations", "conv_id", "turn", "role", "text")
    expected = sorted(test_chat.brute_force(turns, 512))
    assert collect_sorted_rows(queries.chat_perspectives(spark, sample)) == expected


def test_benchmark_leaks(spark, sample, docs):
    items = table(sample, "benchmark", "item_id", "text")
    expected = [
        (doc_id, [item_id for item_id, item in items if item.upper() in text.upper()])
        for doc_id, text in docs
    ]
    assert any(leaks for _, leaks in expected)
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample), "doc_id", "leaks.item_id"
        )
        == expected
    )


def test_token_file_contents(spark, sample, docs):
    encoded_docs = [
        [*get_reference_token_ids(text, "word_bpe_49k.json"), 2] for _, text in docs
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc[0], start, len(ids), crc32(ids))
        for doc, start, ids in zip(docs, starts, encoded_docs)
    ]
    assert collect_sorted_rows(queries.token_file_contents(spark, sample)) == expected


@pytest.mark.parametrize(
    ("query", "shuffles"), [("found_secrets", 0), ("chat_perspectives", 1)]
)
def test_secret_scan_and_chat_rendering_avoid_python_udfs(
    spark, sample, capsys, query, shuffles
):
    getattr(queries, query)(spark, sample).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == shuffles
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
