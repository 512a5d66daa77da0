"""A BM25 index that finds all entries above a threshold by block-max WAND (Ding and Suel, 2011).

All posting lists share the same block boundaries. One sum per block therefore gives an upper bound
on its scores, and cursors for thousands of queries can advance together in vectorized operations.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from turnout.llm.arrays import (
    distinct,
    is_run_start,
    parent_indices,
    slice_by_weight,
    concat_ranges,
)
from turnout.llm.words import Words

K1, B = 1.2, 0.75

# Entries per block, and the number of block maxima summed per batch.
BLOCK_SIZE = 8
_BLOCK_MAXIMA_PER_BATCH = 1 << 18

# Floating-point tolerance, so that entries scoring exactly the threshold still match.
_EPSILON = 1e-9


@dataclass(frozen=True)
class CollectionStats:
    """Total counts of ``entries`` and ``words``, and document frequency by hash (``holders``)."""

    entries: int
    words: int
    holders: pd.Series


class Bm25Index:
    """Inverted index over entries with at least one word each. A query is a set of terms.

    Scores are normalized to [0, 1] by each entry's self-match score, so one threshold works for
    entries of any length. Block pruning is most effective when entries are sorted by length.
    When indexing a shard, pass ``collection_stats`` to get the same scores as a full index.
    """

    def __init__(self, entries: Words, collection_stats: CollectionStats | None = None):
        lengths = entries.counts
        self._size = len(lengths)
        self._blocks = -(-len(lengths) // BLOCK_SIZE)
        self._vocabulary = pd.Index(distinct(entries.hashes))

        # Encode each posting as a single integer that sorts by term, then by entry.
        posting_keys = self.term_ids(entries.hashes) * self._size + parent_indices(
            lengths
        )
        self._postings, term_freq = np.unique(posting_keys, return_counts=True)
        terms, self._entry = np.divmod(self._postings, self._size)
        if collection_stats is None:
            local_doc_freq = pd.Series(np.bincount(terms), self._vocabulary)
            collection_stats = CollectionStats(
                self._size, lengths.sum(), local_doc_freq
            )
        doc_freq = collection_stats.holders.loc[self._vocabulary].to_numpy()[terms]
        idf = np.log1p((collection_stats.entries - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (
            1
            - B
            + B
            * lengths[self._entry]
            * collection_stats.entries
            / collection_stats.words
        )
        weights = idf * term_freq * (K1 + 1) / (term_freq + length_norm)
        self._impact = weights / np.bincount(self._entry, weights)[self._entry]

        # A cell is the segment of one posting list within one block.
        cell_starts = np.flatnonzero(
            is_run_start(terms * self._blocks + self._entry // BLOCK_SIZE)
        )
        self._cell_bounds = np.append(cell_starts, len(terms))
        self._cell_block = self._entry[cell_starts] // BLOCK_SIZE
        self._cell_max = np.maximum.reduceat(self._impact, cell_starts)
        self._term_cells = np.searchsorted(
            terms[cell_starts], np.arange(len(self._vocabulary) + 1)
        )

    def term_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each word hash, or -1 if it is out of vocabulary."""
        return self._vocabulary.get_indexer(hashes)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Given (query, term) pairs, return all (query, entry, score) at or above ``threshold``."""
        queries, terms = np.divmod(distinct(queries << 32 | terms), 1 << 32)
        first_cells = self._term_cells[terms]
        cell_counts = self._term_cells[terms + 1] - first_cells

        matches = []
        query_costs = np.bincount(queries, cell_counts).astype(np.int64) + self._blocks
        for batch in slice_by_weight(query_costs, _BLOCK_MAXIMA_PER_BATCH):
            pairs = slice(*np.searchsorted(queries, [batch.start, batch.stop]))
            cells = concat_ranges(first_cells[pairs], cell_counts[pairs])
            # Group cells by (query, block), encoded as a single integer key.
            group_keys = np.repeat(
                (queries[pairs] - batch.start) * self._blocks, cell_counts[pairs]
            )
            group_keys += self._cell_block[cells]
            is_candidate = (
                np.bincount(group_keys, self._cell_max[cells]) >= threshold - _EPSILON
            )
            candidates = np.flatnonzero(is_candidate[group_keys])
            for group_key, entry, score in self._wand(
                group_keys[candidates], cells[candidates], threshold - _EPSILON
            ):
                matches.append((batch.start + group_key // self._blocks, entry, score))
        return matches

    def _wand(
        self, group_keys: np.ndarray, cells: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Run WAND with one cursor per cell, scoring only entries that may reach ``threshold``."""
        matches, cursors = [], self._cell_bounds[cells]
        while len(cursors):
            order = np.argsort(
                group_keys * BLOCK_SIZE + self._entry[cursors] % BLOCK_SIZE,
                kind="stable",
            )
            group_keys = group_keys[order]
            cells = cells[order]
            cursors = cursors[order]
            entries = self._entry[cursors]
            maxima = self._cell_max[cells]
            is_group_start = is_run_start(group_keys)
            group_starts = np.flatnonzero(is_group_start)
            group_indices = np.cumsum(is_group_start) - 1

            # The pivot is the first entry where the cumulative upper bound reaches the threshold.
            prefix_sums = np.cumsum(maxima)
            meets_threshold = (
                prefix_sums - (prefix_sums - maxima)[group_starts][group_indices]
                >= threshold
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, entries, self._size), group_starts
            )

            is_aligned = entries[group_starts] == pivots
            scores = np.add.reduceat(
                self._impact[cursors] * (entries == pivots[group_indices]), group_starts
            )
            hits = np.flatnonzero(is_aligned & (scores >= threshold))
            matches += zip(
                group_keys[group_starts[hits]].tolist(),
                pivots[hits].tolist(),
                scores[hits].tolist(),
            )

            # Advance cursors to the pivot, or past it once it has been scored.
            skip_distances = (pivots + is_aligned)[group_indices] - entries
            lagging = np.flatnonzero(skip_distances > 0)
            targets = self._postings[cursors[lagging]] + skip_distances[lagging]
            cursors[lagging] = np.searchsorted(self._postings, targets)
            in_bounds = cursors < self._cell_bounds[cells + 1]
            group_keys = group_keys[in_bounds]
            cells = cells[in_bounds]
            cursors = cursors[in_bounds]
        return matches
