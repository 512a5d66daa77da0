"""Word shingle sets for documents, deduplicated and pruned to near-duplicate candidates."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, floor, lit

from turnout.llm.arrays import (
    binary_array,
    list_array,
    is_run_start,
    parent_indices,
    split_batches,
)
from turnout.llm.corpus import Corpus, join_text_metadata
from turnout.llm.words import Words
from turnout.llm.workspace import materialize, stored_briefly
from turnout.operators.skew import skew_safe_join

# Each shingle flips one bit of its set's signature, so the Hamming distance between two signatures
# is a lower bound on the size of the sets' symmetric difference.
SIGNATURE_BITS = 1024


@dataclass(frozen=True)
class Similarity:
    """Sets of ``words``-word shingles match if their Jaccard similarity is at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def spare(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that a matching set can be missing."""
        return floor(size * (100 - self.percent) / 100)

    def least_shared(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for two sets to match, given the sum of their sizes."""
        return -(-size_sums * self.percent // (100 + self.percent))


@dataclass(frozen=True)
class ShingleSets:
    """Groups of documents with identical shingle sets, and the candidate sets to compare.

    ``members`` has each document's ``key``, ``doc_id``, ``size`` and ``leader`` (its representative:
    the smallest key with the same set). A document without shingles represents itself. ``sets`` has
    the ``key``, ``size``, ``shingles`` and ``signature`` of every representative left after pruning.
    """

    members: DataFrame
    sets: DataFrame

    @classmethod
    def of(cls, corpus: Corpus, similarity: Similarity) -> "ShingleSets":
        """Scan the texts twice: summarize all of them, then build full sets for the candidates."""
        with stored_briefly(
            _summarize_sets(corpus.texts, similarity), "summaries"
        ) as summaries:
            members = materialize(
                _assign_representatives(summaries.drop("probes")), "members"
            )
            representatives = members.filter(
                (col("key") == col("leader")) & (col("size") > 0)
            )
            candidate_keys = materialize(
                _prune_isolated_sets(representatives, summaries, similarity), "hopeful"
            )
        texts = join_text_metadata(corpus.texts, candidate_keys, "left_semi").select(
            "key", "text"
        )
        return cls(members, materialize(_build_full_sets(texts, similarity), "sets"))


def shingle_sets(texts: pa.Array, shingle_size: int) -> Words:
    """Return each text's distinct shingle hashes in ascending order, after ASCII lowercasing."""
    shingles = Words.between_spaces(pc.ascii_lower(texts)).shingles(shingle_size)
    for text_index in range(len(texts)):
        shingles.of(text_index).sort()
    return _filter_shingles(
        shingles,
        is_run_start(shingles.hashes) | is_run_start(parent_indices(shingles.counts)),
    )


def _filter_shingles(sets: Words, mask: np.ndarray) -> Words:
    indices = np.flatnonzero(mask)
    return Words(sets.hashes[indices], np.searchsorted(indices, sets.bounds))


def _summarize_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each set's ``size``, ``digest`` and ``probes`` (shingles sampled by low hash value)."""
    # Sample a somewhat larger fraction of each set than a matching set can be missing.
    sample_percent = min((100 - similarity.percent) * 5 // 4 + 8, 100)
    max_probe_hash = np.uint64((2**64 - 1) * sample_percent // 100)

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = shingle_sets(batch["text"], similarity.words)
            probes = _filter_shingles(sets, sets.hashes <= max_probe_hash)
            digests = [
                xxhash.xxh3_128_digest(sets.hashes[start:end])
                for start, end in pairwise(sets.bounds)
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "size": sets.counts,
                    "digest": digests,
                    "probes": list_array(probes.hashes.view(np.int64), probes.bounds),
                }
            )

    schema = "key long, doc_id long, size long, digest binary, probes array<long>"
    return texts.mapInArrow(summarize_batches, schema)


def _assign_representatives(summaries: DataFrame) -> DataFrame:
    by_digest = summaries.filter(col("size") > 0).groupBy("digest")
    digest_counts = by_digest.agg(
        F.min("key").alias("first"), count("*").alias("copies")
    )
    duplicate_sets = materialize(digest_counts.filter(col("copies") > 1), "copied-sets")
    joined = skew_safe_join(
        summaries, duplicate_sets, ["digest"], "left", size="copies"
    )
    return joined.select(
        "key", "doc_id", "size", coalesce("first", "key").alias("leader")
    )


def _prune_isolated_sets(
    representatives: DataFrame, summaries: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop sets with too many unshared shingles to meet the similarity threshold.

    Sampling is consistent: a shingle is a probe in every set containing it or in none, so a probe
    counted once is unique to its set. This causes no false negatives and eliminates most documents
    using only a sample of their shingles.
    """
    probes = summaries.join(representatives, "key", "left_semi").select(
        "key", explode("probes")
    )
    probe_counts = probes.groupBy("col").agg(
        count("*").alias("sets"), F.min("key").alias("key")
    )
    unshared_counts = (
        probe_counts.filter(col("sets") == 1)
        .groupBy("key")
        .agg(count("*").alias("own"))
    )
    is_candidate = coalesce("own", lit(0)) <= similarity.spare(col("size"))
    return (
        representatives.join(unshared_counts, "key", "left")
        .filter(is_candidate)
        .select("key")
    )


def _build_full_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = shingle_sets(batch["text"], similarity.words)
            bit_indices = sets.hashes.view(np.int64) % SIGNATURE_BITS
            bit_indices += parent_indices(sets.counts) * SIGNATURE_BITS
            signatures = np.zeros(len(batch) * SIGNATURE_BITS // 8, np.uint8)
            np.bitwise_xor.at(
                signatures, bit_indices // 8, (1 << bit_indices % 8).astype(np.uint8)
            )
            bounds = np.arange(len(batch) + 1) * (SIGNATURE_BITS // 8)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": sets.counts,
                    "shingles": list_array(sets.hashes.view(np.int64), sets.bounds),
                    "signature": binary_array(signatures, bounds),
                }
            )

    return texts.mapInArrow(
        shingle_batches, "key long, size long, shingles array<long>, signature binary"
    )
