"""Vectorized 64-bit hashing of the words and word n-grams in a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from turnout.llm.arrays import sizes_to_offsets, flatten_bytes, concat_ranges

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Bit masks that select the first 0 to 8 bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Hashing is vectorized up to this length, eight bytes per step. Longer strings are hashed one by one.
_SHORT_RANGE_LIMIT = 32


@dataclass(frozen=True)
class Words:
    """Concatenated word hashes for a batch of texts, with the offsets of each text's words."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace and hash each word without normalization."""
        data, offsets = newline_terminated_bytes(texts)
        return cls.runs(data, offsets, ~is_space(data))

    @classmethod
    def terms(cls, texts: pa.Array) -> "Words":
        """Hash each alphanumeric run, ignoring case and punctuation."""
        data, offsets = newline_terminated_bytes(_lower_case(texts))
        word_mask = (
            in_ascii_range(data, "a", "z")
            | in_ascii_range(data, "0", "9")
            | (data >= 0x80)
        )
        # Exclude non-ASCII punctuation (U+0080-00BF and U+2000-2FFF) by UTF-8 lead byte and width.
        for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
            word_mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = (
                False
            )
        return cls.runs(data, offsets, word_mask)

    @classmethod
    def runs(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Hash each byte run selected by ``word_mask``, which must exclude each text's last byte."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        return cls(hash_ranges(data, starts, ends), np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]

    def shingles(self, ngram_size: int) -> "Words":
        """Hash each shingle of ``ngram_size`` words. A shorter text with any words yields one."""
        counts = self.counts
        padded_offsets = sizes_to_offsets(counts + ngram_size)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], counts)] = self.hashes
        n_shingles = np.maximum(counts - ngram_size + 1, counts > 0)
        return Words(
            mix64(
                hash_ngrams(padded, ngram_size)[
                    concat_ranges(padded_offsets[:-1], n_shingles)
                ]
            ),
            sizes_to_offsets(n_shingles),
        )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a polynomial hash of each window of ``ngram_size`` consecutive hashes."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:count]
    for step in range(1, ngram_size):
        combined = combined * GOLDEN_RATIO_64 + hashes[step : step + count]
    return combined


def newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts to bytes and offsets, appending a newline to each so no word spans two texts."""
    newline = pa.scalar("\n", texts.type)
    separator = pa.scalar("", texts.type)
    return flatten_bytes(pc.binary_join_element_wise(texts, newline, separator))


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range ``first`` to ``last``."""
    return (data >= ord(first)) & (data <= ord(last))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | in_ascii_range(data, "\t", "\r")


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes in each range. Ranges must be non-empty."""
    lengths = ends - starts
    chunks = uint64_windows(data)

    def read_chunk(indices: np.ndarray | slice, offset: int) -> np.ndarray:
        return (
            chunks[starts[indices] + offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[indices] - offset, 8)]
        )

    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_RATIO_64 ^ read_chunk(slice(None), 0)
    )
    pending = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_RANGE_LIMIT))
    for offset in range(8, _SHORT_RANGE_LIMIT, 8):
        hashes[pending] = mix64(hashes[pending] ^ read_chunk(pending, offset))
        pending = pending[lengths[pending] > offset + 8]

    long_indices = np.flatnonzero(lengths > _SHORT_RANGE_LIMIT)
    view = memoryview(data)
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = np.array(
        [xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans], np.uint64
    )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def _lower_case(texts: pa.Array) -> pa.Array:
    try:
        return pc.utf8_lower(texts)
    except pa.ArrowInvalid:
        # Spark strings can contain invalid UTF-8.
        sanitized = [
            text.decode(errors="replace")
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pc.utf8_lower(pa.array(sanitized))
