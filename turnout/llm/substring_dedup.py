"""Exact substring deduplication using sharded run-length indexes.

A *window* is a substring of the minimum length to remove. A corpus is too large to index on one
machine, so windows are partitioned such that identical ones land in the same shard. A window's
*anchor* is its minimizer (the minimum hash of its byte n-grams), and a *segment* is a run of
consecutive windows with the same anchor. The algorithm is:

1. Keep at most two copies of each segment. That is enough to detect a duplicate and avoids hot keys.
2. Skip segments that share their anchor with no other. They cannot match, so their bytes are never
   shuffled.
3. Partition the rest by the first occurrence of their anchor, and merge adjacent segments.
4. Index each shard and use matching statistics to flag the windows that have a full-length match.
5. Split anchor buckets that are too large for one index by re-anchoring on longer n-grams.

Each step emits the unique windows. All others are duplicates, so copies need not be tracked.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from turnout.llm.arrays import (
    distinct,
    flatten_bytes,
    is_run_start,
    parent_indices,
    concat_ranges,
    split_batches,
)
from turnout.llm.columns import gaps, let, span
from turnout.llm.corpus import Corpus, join_text_metadata
from turnout.llm.run_index import RunIndex
from turnout.llm.words import LOW_BYTE_MASKS, GOLDEN_RATIO_64, uint64_windows
from turnout.llm.workspace import materialize, stored_briefly
from turnout.operators.skew import HotKeys

# Target text size per index, and the maximum number of segments per anchor bucket.
INDEX_BYTES = 1 << 19
MAX_BUCKET_SIZE = 4096

# Small buckets share a shard if their anchors first occur in the same byte range of a document.
_FEW_SEGMENTS, _HOME_BYTES = 16, 1 << 13

# Approximate windows per merged piece. Bounded because a shard's pieces are read in lockstep.
_PIECE_SIZE = 1024

# Long texts are split into overlapping chunks of this many windows.
CHUNK_SIZE = 1 << 18

# Windows hashed per batch, sized so that the working arrays fit in the CPU cache.
_BATCH_SIZE = 1 << 15

_RUNS_SCHEMA = "key long, start int, windows int"


def remove_repeats(
    docs: DataFrame, min_length: int = 200, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Remove duplicate substrings, returning one row per document.

    The output has ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes. A byte of
    the UTF-8 text is removed if it lies in a substring of ``min_length`` bytes that also occurs at
    another position, in the same document or another. All occurrences are removed. ``kept`` is
    binary because a removal may split a multi-byte character.

    Null and empty texts have no kept bytes and no removed spans. Long texts are searched in full.
    Duplicate rows count as copies of each other, and null ids get no special treatment. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = Corpus.of(docs).texts.select(
        "key", "doc_id", col("text").cast("binary").alias("bytes")
    )
    unique_runs = _find_unique_windows(
        texts.drop("doc_id"), min_length, max_bucket_size
    )
    span_list = collect_list(span(col("start"), col("start") + col("windows")))
    unique_spans = (
        unique_runs.repartition("key")
        .groupBy("key")
        .agg(sort_array(span_list).alias("unique"))
    )

    n_bytes = length("bytes")
    duplicate_runs = gaps(coalesce("unique", array()), n_bytes - min_length + 1)
    duplicate_spans = transform(
        duplicate_runs, lambda run: span(run["start"], run["end"] + min_length - 1)
    )
    with_kept_spans = join_text_metadata(texts, unique_spans).withColumn(
        "left", gaps(duplicate_spans, n_bytes)
    )
    return with_kept_spans.select(
        "doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        gaps(col("left"), n_bytes).alias("removed"),
        let(col("bytes"), lambda data: _concat_spans(data, col("left"))).alias("kept"),
    )


def _concat_spans(data: Column, spans: Column) -> Column:
    def extract_span(byte_span: Column) -> Column:
        return substring(
            data, byte_span["start"] + 1, byte_span["end"] - byte_span["start"]
        ).cast("string")

    return array_join(transform(spans, extract_span), "").cast("binary")


def _find_unique_windows(
    texts: DataFrame, window_size: int, max_bucket_size: int
) -> DataFrame:
    """Return runs of windows that occur once, as ``key``, ``start`` and a ``windows`` count."""
    chunk_starts = explode(
        sequence(lit(0), length("bytes") - window_size, lit(CHUNK_SIZE))
    )
    chunk_bytes = substring("bytes", col("origin") + 1, CHUNK_SIZE + window_size - 1)
    exploded = texts.filter(length("bytes") >= window_size).withColumn(
        "origin", chunk_starts
    )
    chunks = exploded.withColumn("bytes", chunk_bytes)
    unique_runs = []
    # Once the n-gram spans the window, only identical windows share an anchor, so no bucket is
    # oversized.
    for ngram_size in sorted(
        {max(window_size * percent // 100, 1) for percent in (32, 88, 100)}
    ):
        with stored_briefly(
            _extract_segments(chunks, window_size, ngram_size), "segments"
        ) as segments:
            assigned = materialize(
                _assign_partition_keys(
                    segments, max_bucket_size, ngram_size < window_size
                ),
                "housed",
            )
        pieces = materialize(
            _pieces(assigned.filter(~col("alone")), chunks, window_size), "pieces"
        )
        unique_runs += [
            assigned.filter("alone").select("key", "start", "windows"),
            materialize(
                _find_unmatched_windows(pieces.filter(isnotnull("home")), window_size),
                "unmatched",
            ),
        ]
        chunks = pieces.filter(isnull("home")).selectExpr(
            "key", "bytes", "start AS origin"
        )
        if chunks.isEmpty():
            break
    return reduce(DataFrame.unionByName, unique_runs)


def _extract_segments(
    chunks: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Return each segment's first and last occurrence, with its ``anchor`` and chunk ``origin``."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes"):
            data, offsets = flatten_bytes(batch["bytes"])
            row_indices, starts, window_counts, anchors = compute_segments(
                data, offsets, window_size, ngram_size
            )
            view, ranges = memoryview(data), zip(
                starts.tolist(), (starts + window_counts).tolist()
            )
            digests = [
                xxhash.xxh3_64_intdigest(view[start : end + window_size - 1])
                for start, end in ranges
            ]
            chunk_starts = batch["origin"].to_numpy()[row_indices]
            yield pa.record_batch(
                {
                    "anchor": anchors.view(np.int64),
                    "digest": np.array(digests, np.uint64).view(np.int64),
                    "origin": chunk_starts,
                    "key": batch["key"].take(row_indices),
                    "start": (chunk_starts + starts - offsets[row_indices]).astype(
                        np.int32
                    ),
                    "windows": window_counts.astype(np.int32),
                }
            )

    schema = f"anchor long, digest long, origin int, {_RUNS_SCHEMA}"
    segments = chunks.mapInArrow(segment_batches, schema)
    occurrence = struct("key", "start", "windows", "origin")
    first, last = F.min(occurrence), F.max(occurrence)
    first_and_last = when(first == last, array(first)).otherwise(array(first, last))
    deduplicated = segments.groupBy("anchor", "digest").agg(
        first_and_last.alias("places")
    )
    return deduplicated.select("anchor", inline("places"))


def _assign_partition_keys(
    segments: DataFrame, max_bucket_size: int, can_split: bool
) -> DataFrame:
    """Flag segments in singleton buckets as ``alone`` and give the rest a partition key, ``home``.

    If ``can_split`` is set, oversized buckets get a null key so that the next pass splits them.
    """
    regular_segments, hot_segments = HotKeys.of(segments, ["anchor"]).split(segments)
    by_anchor = Window.partitionBy("anchor")
    doc_region = struct("key", floor(col("start") / _HOME_BYTES))
    with_bucket_stats = regular_segments.withColumns(
        {
            "crowd": count("*").over(by_anchor),
            "first": F.min(doc_region).over(by_anchor),
        }
    )
    bucket_size = col("crowd")
    oversized_key = when(lit(not can_split), col("anchor"))
    partition_key = (
        when(bucket_size > max_bucket_size, oversized_key)
        .when(bucket_size > _FEW_SEGMENTS, col("anchor"))
        .when(bucket_size > 1, xxhash64("first"))
    )
    assigned = with_bucket_stats.withColumns(
        {"alone": bucket_size == 1, "home": partition_key}
    ).drop("crowd", "first")
    return assigned.union(
        hot_segments.withColumns({"alone": lit(False), "home": oversized_key})
    ).drop("anchor")


def _pieces(segments: DataFrame, chunks: DataFrame, window_size: int) -> DataFrame:
    """Merge adjacent segments with the same partition key and slice ``bytes`` from their chunk."""
    group_keys = ["key", "origin", "home", floor(col("start") / _PIECE_SIZE)]
    running_total = F.sum("windows").over(
        Window.partitionBy(*group_keys).orderBy("start")
    )
    # Gaps and islands: contiguous segments have the same number of skipped windows before them.
    islands = segments.withColumn(
        "skipped", col("start") + col("windows") - running_total
    )
    merged = islands.groupBy(*group_keys, "skipped").agg(
        F.min("start").alias("start"), F.sum("windows").cast("int").alias("windows")
    )
    piece_bytes = substring(
        "bytes", col("start") - col("origin") + 1, col("windows") + window_size - 1
    )
    joined = join_text_metadata(chunks, merged, "inner", "origin")
    return joined.select("key", "start", "windows", "home", piece_bytes.alias("bytes"))


def _find_unmatched_windows(pieces: DataFrame, window_size: int) -> DataFrame:
    """Shard pieces by ``home``, index each shard and return windows with no full-length match."""

    def search_shard(shard: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(shard["bytes"].combine_chunks())
        sizes = np.diff(offsets)
        piece_indices = parent_indices(sizes)
        positions = concat_ranges(0, sizes)
        is_window = positions < shard["windows"].to_numpy()[piece_indices]
        is_unmatched = (
            RunIndex(data, offsets).matching_statistics(np.arange(len(sizes)))
            < window_size
        )

        labels = np.where(is_window & is_unmatched, piece_indices, -1)
        run_starts = np.flatnonzero(is_run_start(labels))
        is_unique = labels[run_starts] >= 0
        unique_starts = run_starts[is_unique]
        counts = np.diff(run_starts, append=len(labels))[is_unique]
        starts = (
            shard["start"].to_numpy()[piece_indices[unique_starts]]
            + positions[unique_starts]
        )
        keys = shard["key"].take(piece_indices[unique_starts])
        return pa.table(
            {"key": keys, "start": starts.astype("i4"), "windows": counts.astype("i4")}
        )

    total_bytes = pieces.agg(F.sum(col("windows") + window_size - 1)).first()[0] or 0
    sharded = pieces.withColumn(
        "shard", pmod(xxhash64("home"), total_bytes // INDEX_BYTES + 1)
    )
    return sharded.groupBy("shard").applyInArrow(search_shard, _RUNS_SCHEMA)


def compute_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's text index, start offset in ``data``, window count and anchor.

    A segment also ends at a window that starts with its anchor n-gram. All windows in a segment
    therefore share one anchor position, each at a different offset, so no two can be identical.
    """
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for batch_start in range(0, len(data) - window_size + 1, _BATCH_SIZE):
        overlap = min(batch_start, 1)
        hashes = _hash_byte_ngrams(
            data[batch_start - overlap : batch_start + _BATCH_SIZE + window_size - 1],
            ngram_size,
        )
        minimizers = _sliding_min(hashes, window_size - ngram_size + 1)
        is_segment_start = is_run_start(minimizers)
        is_segment_start[1:] |= hashes[: len(minimizers) - 1] == minimizers[:-1]
        positions = np.flatnonzero(is_segment_start[overlap:])
        starts.append(batch_start + positions)
        anchors.append(minimizers[overlap + positions])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)

    window_ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = distinct(np.concatenate([starts, offsets, window_ends]))
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    valid_indices = np.flatnonzero(boundaries[:-1] < window_ends[text_indices])
    segment_anchors = anchors[
        np.searchsorted(starts, boundaries[valid_indices], "right") - 1
    ]
    return (
        text_indices[valid_indices],
        boundaries[valid_indices],
        np.diff(boundaries)[valid_indices],
        segment_anchors,
    )


def _hash_byte_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` bytes by combining the hashes of half-length n-grams."""
    size = min(ngram_size, 8)
    hashes = uint64_windows(data)[: len(data) - size + 1] & LOW_BYTE_MASKS[size]
    while size < ngram_size:
        step = min(size, ngram_size - size)
        combined = hashes[:-step] * GOLDEN_RATIO_64
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes, size = combined, size + step
    return hashes * GOLDEN_RATIO_64


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size = size + step
    return values
