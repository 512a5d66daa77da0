"""A run-length Burrows-Wheeler transform (BWT) index sampled at run boundaries (Gagie et al., 2020).

Repetitive text produces long runs of one symbol in the BWT, so the index stores a few values per
run instead of a suffix array. A suffix has its longest common prefix (LCP) with the suffix sorted
just above or below it. Within a run, both neighbours extend left by the same symbol, so their LCPs
grow by one. A neighbour changes only at a run boundary, where the LCP is sampled.
"""

import numpy as np

from turnout.llm.arrays import sizes_to_offsets, is_run_start

# Symbols use nine bits: 0 is end padding, 1 is the string separator, and byte values start at 2.
_SEPARATOR, _FIRST_BYTE, _BITS = 1, 2, 9
_PACKED_PREFIX_LENGTH = 7


class RunIndex:
    """A run-length BWT index of the strings concatenated in ``data`` at offsets ``bounds``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self._lengths = np.diff(bounds)
        symbols = np.insert(
            data.astype(np.uint16) + _FIRST_BYTE, bounds[1:], _SEPARATOR
        )
        prefixes = _pack_prefixes(symbols)
        suffix_array, rank = _build_suffix_array(prefixes[:-1])
        self._separator_rows = rank[bounds[1:] + np.arange(len(self._lengths))]

        bwt = symbols[suffix_array - 1]
        self._heads = np.flatnonzero(is_run_start(bwt))
        self._tails = np.append(self._heads[1:], len(bwt)) - 1

        # LF mapping: sorted by symbol, runs map to consecutive row ranges of the left-extended suffixes.
        order = np.argsort(bwt[self._heads], kind="stable")
        heads = self._heads[order]
        tails = self._tails[order]
        head_samples, tail_samples = (
            (suffix_array[rows] - 1) % len(symbols) for rows in (heads, tails)
        )
        boundary_lcps = _common_prefix_lengths(
            prefixes, tail_samples[:-1], head_samples[1:]
        )
        self._shift, self._above, self._below = np.zeros((3, len(order)), np.int64)
        self._shift[order] = sizes_to_offsets(tails - heads + 1)[:-1] - heads
        self._above[order[1:]], self._below[order[:-1]] = boundary_lcps, boundary_lcps

    @property
    def runs(self) -> int:
        """The number of BWT runs. The index size is proportional to this."""
        return len(self._heads)

    def matching_statistics(self, string_ids: np.ndarray) -> np.ndarray:
        """Return, for each position in the given strings, the length of its longest match elsewhere.

        The strings are processed in one vectorized pass, each from right to left.
        Results are concatenated in the order of ``string_ids``.
        """
        bounds = sizes_to_offsets(self._lengths[string_ids])
        match_lengths = np.zeros(bounds[-1], np.int64)
        longest_first = np.argsort(-self._lengths[string_ids], kind="stable")
        string_ids = string_ids[longest_first]
        ends = bounds[1:][longest_first]
        lengths = self._lengths[string_ids]
        rows = self._separator_rows[string_ids]
        lcp_above = lcp_below = np.zeros(len(string_ids), np.int64)
        for suffix_length in range(1, lengths.max(initial=0) + 1):
            n_active = np.count_nonzero(lengths >= suffix_length)
            rows = rows[:n_active]
            run_ids = np.searchsorted(self._heads, rows, "right") - 1
            lcp_above = np.where(
                rows == self._heads[run_ids],
                self._above[run_ids],
                lcp_above[:n_active] + 1,
            )
            lcp_below = np.where(
                rows == self._tails[run_ids],
                self._below[run_ids],
                lcp_below[:n_active] + 1,
            )
            rows = rows + self._shift[run_ids]
            match_lengths[ends[:n_active] - suffix_length] = np.minimum(
                np.maximum(lcp_above, lcp_below), suffix_length
            )
        return match_lengths


def _pack_prefixes(symbols: np.ndarray) -> np.ndarray:
    """Pack the first seven symbols of each suffix, including the empty one, into a sortable integer."""
    padded = np.concatenate([symbols, np.zeros(_PACKED_PREFIX_LENGTH, np.uint16)])
    packed = np.zeros(len(symbols) + 1, np.int64)
    for offset in range(_PACKED_PREFIX_LENGTH):
        packed <<= _BITS
        packed |= padded[offset : offset + len(packed)]
    return packed


def _build_suffix_array(prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only tied suffixes."""
    size = len(prefixes)
    suffix_array = np.argsort(prefixes)
    rank = np.full(size + 1, -1)
    tied_rows = np.arange(size)
    keys = prefixes[suffix_array]
    depth = _PACKED_PREFIX_LENGTH
    while True:
        is_group_start = is_run_start(keys)
        rank[suffix_array[tied_rows]] = np.maximum.accumulate(
            tied_rows * is_group_start
        )
        tied_rows = tied_rows[~(is_group_start & np.append(is_group_start[1:], True))]
        if not len(tied_rows):
            return suffix_array, rank
        starts = suffix_array[tied_rows]
        keys = rank[starts] * (size + 1) + rank[starts + depth]
        order = np.argsort(keys, kind="stable")
        suffix_array[tied_rows], keys, depth = starts[order], keys[order], 2 * depth


def _common_prefix_lengths(
    prefixes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of the suffixes at each pair of distinct positions."""
    lengths = np.zeros(len(left), np.int64)
    diff_bits = prefixes[left] ^ prefixes[right]
    tied_pairs = np.flatnonzero(diff_bits == 0)
    while len(tied_pairs):
        lengths[tied_pairs] += _PACKED_PREFIX_LENGTH
        depth = lengths[tied_pairs[0]]
        diff_bits[tied_pairs] = (
            prefixes[left[tied_pairs] + depth] ^ prefixes[right[tied_pairs] + depth]
        )
        tied_pairs = tied_pairs[diff_bits[tied_pairs] == 0]
    return lengths + sum(
        diff_bits < 1 << _BITS * n_trailing
        for n_trailing in range(1, _PACKED_PREFIX_LENGTH)
    )
