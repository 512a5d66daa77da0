"""Document tokenization using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import AddedToken, Tokenizer

from turnout.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    slice_by_weight,
    split_batches,
)
from turnout.llm.words import is_space, in_ascii_range
from turnout.llm.workspace import cache_per_worker

# Token ids are packed into one binary value per document as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# Bytes of text encoded per batch, and bytes of distinct words cached per worker.
TEXT_BYTES_PER_BATCH = 6 << 20
_REMEMBERED_BYTES = 8 << 20

# Delimiter for encoding many words as one text. It spans a word boundary, so no word can contain it.
_WORD_END = "ab\x00"

# Tokenizer steps that never look across the boundaries found by ``_word_starts``.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize(texts: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Replace ``text``, which must not be null, with ``n_tokens`` and ``ids`` ending in ``end_id``.

    No other special tokens are added. Special token strings in the input are encoded as plain text.
    """
    get_encoder = broadcast_encoder(texts.sparkSession, tokenizer_path, end_id)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            ids, offsets = get_encoder().encode(batch["text"])
            with_counts = batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )
            yield with_counts.append_column(
                "ids", binary_array(ids, offsets * ID_BYTES)
            )

    schema = texts.drop("text").schema.add("n_tokens", "long").add("ids", "binary")
    return texts.mapInArrow(encode_batches, schema)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], "Encoder"]:
    """Return a getter for the worker's cached ``Encoder``. Only the driver reads the file."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    return cache_per_worker(spark, tokenizer_json, lambda text: Encoder(text, end_id))


class Encoder:
    """Tokenizer wrapper that caches ids per word and gives the same ids as encoding whole texts.

    The library spends most of its time tracking offsets for every occurrence of a word, so only
    cache misses are passed to it. If the tokenizer is not known to treat words independently, texts
    are encoded without splitting.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._may_cut = _treats_words_independently(json.loads(tokenizer_json))
        if self._may_cut:
            self._tokenizer.add_tokens([AddedToken(_WORD_END, normalized=False)])
        self._end_id = end_id
        self._words = self._ids = pa.array([], pa.binary())
        self._is_letter = np.array(
            [chr(code_point).lower().isalpha() for code_point in range(0x800)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with the end id after each text, and the per-text offsets."""
        ids, offsets = self._by_words(texts) if self._may_cut else self._uncut(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _uncut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self._library_ids(text) for text in texts.cast(pa.binary()).to_pylist()
        ]
        return np.concatenate(ids_per_text), sizes_to_offsets(
            list(map(len, ids_per_text))
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[self._word_starts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        id_bytes, word_offsets = flatten_bytes(
            self._look_up(binary_array(data, boundaries))
        )
        return (
            id_bytes.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_BYTES,
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Find where an ASCII non-letter follows a letter, or whitespace follows printable ASCII."""
        candidates = (
            np.flatnonzero(
                (data[2:] < 0x80) & ~in_ascii_range(data[2:] | 0x20, "a", "z")
            )
            + 2
        )
        lead_byte = data[candidates - 2].astype(np.uint16)
        prev_byte = data[candidates - 1]
        # Only one- and two-byte characters are decoded; never split after a wider character.
        prev_code_point = np.where(
            lead_byte >> 5 == 0b110,
            (lead_byte & 0x1F) << 6 | prev_byte & 0x3F,
            prev_byte * (prev_byte < 0x80),
        )
        return candidates[
            self._is_letter[prev_code_point]
            | (in_ascii_range(prev_byte, "!", "~") & is_space(data[candidates]))
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, using the cache where possible."""
        dict_encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, value_set=dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_hits = np.flatnonzero(dict_indices >= 0)
        slots = np.full(len(dict_encoded.dictionary), -1)
        slots[dict_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(slots < 0)
        slots[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = dict_encoded.dictionary.take(cache_misses)
        all_words = pa.concat_arrays([self._words, new_words])
        ids = pa.concat_arrays([self._ids, *self._ask_library(new_words)])
        n_cached = (
            np.searchsorted(flatten_bytes(all_words)[1], _REMEMBERED_BYTES, "right") - 1
        )
        self._words, self._ids = all_words[:n_cached], ids[:n_cached]
        return ids.take(slots).take(dict_encoded.indices)

    def _ask_library(self, words: pa.Array) -> Iterator[pa.Array]:
        delimiter = _WORD_END.encode()
        delimiter_id = self._tokenizer.token_to_id(_WORD_END)
        for batch_slice in slice_by_weight(pc.binary_length(words).to_numpy(), 1 << 12):
            ids = self._library_ids(
                delimiter.join(words[batch_slice].to_numpy(False)) + delimiter
            )
            word_ends = np.flatnonzero(ids == delimiter_id)
            counts = np.diff(word_ends, prepend=-1) - 1
            yield binary_array(
                np.delete(ids, word_ends), sizes_to_offsets(counts) * ID_BYTES
            )

    def _library_ids(self, text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)


def _treats_words_independently(config: dict) -> bool:
    def get_steps(stage: str) -> list[dict]:
        step = config.get(stage)
        return (
            step.get("normalizers", step.get("pretokenizers", [step])) if step else []
        )

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    pre_tokenizers = get_steps("pre_tokenizer")
    return (
        bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], _SPLITTING_STEPS)
        and all(
            matches_any(step, _LOCAL_STEPS)
            for step in get_steps("normalizer") + pre_tokenizers[1:]
        )
        and all(token["special"] for token in config.get("added_tokens", []))
        and not config["model"].get("dropout")
    )
