"""Jaccard similarity self-join with a per-set match limit, without comparing all overlapping sets.

The result is exact: every set gets the requested number of matches, or all that exist.

Identical sets are deduplicated and identified by ``kind``. With items sorted by ascending
frequency, the first few items shared by two similar sets must lie in a prefix of both (prefix
filtering; Xiao et al., 2008). Each distinct set is therefore indexed by combinations of its prefix
items, and only sets in the same bucket (sharing an index key) are compared. An index entry has

* ``depth``, the number of items that make up the key;
* ``room``, an upper bound on the overlap with a set whose first shared items are these;
* ``size``, the number of items in the set, and ``signature``, a 64-bit bitmap of its item hashes.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    getbit,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from turnout.operators.keyed import top_n_by_key
from turnout.operators.skew import HotKeys, skew_safe_join, repartition_by_keys
from turnout.sources.scratch import materialize

# Index keys combine this many items, or the full overlap if that can be smaller. Sets larger than
# MAX_SHORT_SET_SIZE would have too many combinations, so they only combine within a hash class.
SIGNATURE_DEPTH = 4
MAX_SHORT_SET_SIZE = 16

# A bucket with more distinct sets than this is considered large.
LARGE_BUCKET_THRESHOLD = 32

_ENTRY_COLUMNS = ("kind", "size", "room", "signature")


def find_similar_sets(
    sets: DataFrame,
    threshold: Fraction,
    max_matches: int,
    crowd: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return up to ``max_matches`` matches per ``id`` with ``similarity`` >= ``threshold``.

    ``sets`` has ``id`` and ``items``, a non-empty sorted array of distinct values, and should be
    cheap to scan. In buckets larger than ``crowd``, a set is first compared with the smallest sets,
    and with the rest only if it still lacks matches. This avoids an all-pairs comparison of
    near-duplicates.
    """
    # Each set matches its own IDs, so fetch one extra to allow for the self-match.
    needed = max_matches + 1
    distinct_sets = materialize(
        top_n_by_key(sets, ["items"], ["id"], needed)
        .groupBy("items")
        .agg(F.min("id").alias("kind"), collect_list("id").alias("ids")),
        "distinct-sets",
    )
    sorted_sets = repartition_by_keys(
        materialize(_sort_items_by_frequency(distinct_sets), "ordered-sets"), "kind"
    )
    entries = _index_short_sets(sorted_sets, threshold).union(
        _index_long_sets(sorted_sets, threshold)
    )
    candidates = materialize(
        _meet_shortest(entries, threshold, needed, max(crowd, needed)), "meetings"
    )

    exact_matches = distinct_sets.select(
        "kind", explode("ids").alias("partner"), lit(1.0).alias("similarity")
    )
    initial_matches = exact_matches.union(
        _verified(candidates.filter(~col("crowded")), distinct_sets, threshold)
    )
    initial_matches = materialize(
        _get_top_matches(initial_matches, needed), "first-finds"
    )

    large_bucket_entries = candidates.filter("crowded").drop("crowded", "other")
    unresolved_entries = large_bucket_entries.join(
        initial_matches.filter(col("place") == needed), "kind", "left_anti"
    )
    extra_matches = _verified(
        _find_candidate_pairs(unresolved_entries, large_bucket_entries, threshold),
        distinct_sets,
        threshold,
    )
    top_matches = _get_top_matches(
        initial_matches.drop("place").union(extra_matches).distinct(), needed
    )

    match_lists = top_matches.groupBy("kind").agg(
        sort_array(collect_list(struct("place", "partner", "similarity"))).alias(
            "offers"
        )
    )
    matches_by_items = distinct_sets.select("kind", "items").join(match_lists, "kind")
    non_self_matches = F.filter("offers", lambda match: match["partner"] != col("id"))
    selected_matches = inline(F.slice(non_self_matches, 1, max_matches))
    return (
        skew_safe_join(sets, matches_by_items, ["items"])
        .select("id", selected_matches)
        .drop("place")
    )


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _sort_items_by_frequency(distinct_sets: DataFrame) -> DataFrame:
    """Return each distinct set with its item ``hashes`` sorted by ascending frequency."""
    item_hashes = distinct_sets.select("kind", explode("items")).select(
        "kind", xxhash64("col").alias("hash")
    )
    hashes_with_counts = skew_safe_join(
        item_hashes, item_hashes.groupBy("hash").count(), ["hash"]
    )
    return hashes_with_counts.groupBy("kind").agg(
        count("*").cast("int").alias("size"),
        bit_or(expr("shiftleft(1L, int(hash & 63))")).alias("signature"),
        sort_array(collect_list(struct("count", "hash")))["hash"].alias("hashes"),
    )


def _index_short_sets(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each short set by every item combination that can start its overlap with a match."""
    size, mask = col("size"), col("mask")
    max_distance = 1 - threshold
    prefix_length = least(
        size,
        floor(size * max_distance.numerator / max_distance.denominator)
        + SIGNATURE_DEPTH,
    )
    masks = sorted_sets.filter(size <= MAX_SHORT_SET_SIZE).withColumn(
        "mask", explode(sequence(lit(1), F.pow(2, prefix_length).cast("int") - 1))
    )
    depth = bit_count(mask)
    is_full_overlap = (depth < SIGNATURE_DEPTH) & _meets_threshold(
        depth, size, threshold
    )
    selected_hashes = (
        when(getbit(mask, lit(pos)) == 1, get("hashes", pos))
        for pos in range(
            math.floor(MAX_SHORT_SET_SIZE * max_distance) + SIGNATURE_DEPTH
        )
    )
    suffix_length = size - length(F.bin(mask))
    max_overlap = when(is_full_overlap, depth).otherwise(depth + suffix_length)
    combinations = masks.filter(
        is_full_overlap | (depth == SIGNATURE_DEPTH)
    ).withColumn("room", max_overlap)
    return combinations.select(
        xxhash64(*selected_hashes).alias("key"), depth.alias("depth"), *_ENTRY_COLUMNS
    )


def _index_long_sets(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index long sets, and sets that could match one, by item combinations within a hash class.

    With items hashed into ``c`` classes, the first ``c * (depth - 1) + 1`` items that two sets
    share include ``depth`` from one class (Wang et al., 2016). Longer sets have larger overlaps and
    can use more classes, so the number of keys grows only linearly with set size. A pair uses the
    classes of its larger set's ``band``, a size range whose bounds double from band to band.
    """
    size = col("size")
    depth = col("depth")
    num_classes = col("classes")

    def get_size_band(larger_size: Column) -> Column:
        return length(F.bin(floor(larger_size / (MAX_SHORT_SET_SIZE + 1)))) - 1

    def get_min_overlap(larger_size: Column) -> Column:
        return ceil(larger_size * threshold.numerator / threshold.denominator).cast(
            "int"
        )

    bands = sequence(
        get_size_band(size),
        get_size_band(size * threshold.denominator / threshold.numerator),
    )
    min_overlap = get_min_overlap(F.pow(2, "band") * (MAX_SHORT_SET_SIZE + 1))
    prefix_overlap = num_classes * (depth - 1) + 1
    prefix_positions = sequence(
        lit(0), least(size, size - get_min_overlap(size) + prefix_overlap) - 1
    )
    class_positions = F.filter(
        prefix_positions,
        lambda pos: pmod(get("hashes", pos), num_classes) == col("class"),
    )
    combinations = (
        sorted_sets.filter(
            _meets_threshold(size, lit(MAX_SHORT_SET_SIZE + 1), threshold)
        )
        .withColumn("band", explode(bands))
        .withColumn("depth", least(min_overlap, lit(SIGNATURE_DEPTH)))
        .withColumn(
            "classes",
            greatest(((min_overlap - 1) / (SIGNATURE_DEPTH - 1)).cast("int"), lit(1)),
        )
        .withColumn("class", explode(sequence(lit(0), num_classes - 1)))
        .withColumns(
            {"places": class_positions, "at": lit(-1), "key": xxhash64("band")}
        )
    )
    for num_selected in range(SIGNATURE_DEPTH):
        remaining_positions = F.filter("places", lambda pos: pos > col("at"))
        next_position = explode(
            when(depth > num_selected, remaining_positions).otherwise(array("at"))
        )
        combinations = combinations.withColumn("at", next_position).withColumn(
            "key", xxhash64("key", get("hashes", "at"))
        )
    max_overlap = least(prefix_overlap, col("at") + 1) + size - col("at") - 1
    return combinations.withColumn("room", max_overlap).select(
        "key", "depth", *_ENTRY_COLUMNS
    )


def _passes_positional_filter(other: Column, threshold: Fraction) -> Column:
    """Check whether the maximum overlap with ``other`` in the same bucket meets the threshold."""
    max_overlap = least("room", other["room"])
    return _meets_threshold(
        max_overlap, col("size") + other["size"] - max_overlap, threshold
    )


def _passes_bitmap_filter(other: Column, threshold: Fraction) -> Column:
    """Apply a cheap filter with no false negatives: each differing bit implies an unshared item."""
    total_size = col("size") + other["size"]
    hamming_distance = bit_count(col("signature").bitwiseXOR(other["signature"]))
    may_match = _meets_threshold(
        total_size - hamming_distance, total_size + hamming_distance, threshold
    )
    return (
        may_match
        & _passes_positional_filter(other, threshold)
        & (col("kind") != other["kind"])
    )


def _meet_shortest(
    entries: DataFrame, threshold: Fraction, needed: int, crowd: int
) -> DataFrame:
    """Pair each index entry with candidates (``other``) among the smallest sets in its bucket.

    If the key's items alone are enough for a match, they are also enough for any smaller set, so
    ``needed`` candidates cover that case. An entry in a large bucket whose overlap can extend
    beyond the key remains unresolved and gets one extra row flagged as ``crowded``.
    """
    smallest_sets = top_n_by_key(entries, ["key"], ["size", "kind"], crowd + 1)
    smallest_sets = smallest_sets.select(
        "key", "place", struct(*_ENTRY_COLUMNS).alias("other")
    )
    rank = col("place")
    can_overlap_more = col("room") > col("depth")
    is_candidate = ((rank <= needed) | can_overlap_more) & _passes_bitmap_filter(
        col("other"), threshold
    )
    # The planner estimates the index size from the far fewer input sets and might broadcast a side.
    pairs = HotKeys.of(entries, ["key"]).join(entries, smallest_sets, hint="merge")
    pairs = pairs.withColumn("crowded", rank > crowd)
    return pairs.filter(
        when(col("crowded"), can_overlap_more).otherwise(is_candidate)
    ).drop("place")


def _find_candidate_pairs(
    probes: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each probe entry with every candidate (``other``) in its bucket.

    Entries are grouped by ``size`` and ``room`` so the positional filter can prune whole groups.
    """
    grouped_entries = entries.select(
        "key",
        struct("size", "room").alias("shelf"),
        struct(*_ENTRY_COLUMNS).alias("other"),
    )
    groups = grouped_entries.select("key", "shelf").distinct()
    candidate_groups = skew_safe_join(probes, groups, ["key"]).filter(
        _passes_positional_filter(col("shelf"), threshold)
    )
    pairs = skew_safe_join(grouped_entries, candidate_groups, ["key", "shelf"])
    return pairs.filter(_passes_bitmap_filter(col("other"), threshold))


def _verified(
    candidates: DataFrame, distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return the matching IDs per ``kind``."""
    pairs = repartition_by_keys(
        candidates.select("kind", col("other.kind").alias("other")), "kind", "other"
    )
    other_sets = distinct_sets.select(
        col("kind").alias("other"), col("items").alias("theirs"), "ids"
    )
    # This join is skewed: the smallest sets in a large bucket are candidates for all the others.
    with_other_items = skew_safe_join(
        materialize(pairs.distinct(), "candidates"), other_sets, ["other"]
    )
    set_pairs = with_other_items.join(distinct_sets.select("kind", "items"), "kind")
    intersection_size = F.size(array_intersect("items", "theirs"))
    union_size = F.size("items") + F.size("theirs") - intersection_size
    return set_pairs.filter(
        _meets_threshold(intersection_size, union_size, threshold)
    ).select(
        "kind",
        explode("ids").alias("partner"),
        (intersection_size / union_size).alias("similarity"),
    )


def _get_top_matches(matches: DataFrame, needed: int) -> DataFrame:
    return top_n_by_key(matches, ["kind"], [desc("similarity"), "partner"], needed)
