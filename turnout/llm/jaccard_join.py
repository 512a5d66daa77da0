"""Find near duplicates by an exact Jaccard join with grouped prefix filtering (Bouros et al., 2012).

With shingles sorted by ascending frequency, two similar sets must share one of their first few,
their *prefix*. Sets with the same prefix and size pass or fail the same filters, so they are
grouped. Groups are paired on each prefix token and pruned by size and positional filters. Only the
remaining pairs are expanded to their members and verified.

A large cluster of near duplicates has far more edges than are needed to connect it, so connected
components are computed iteratively. Each pass verifies a few candidates per component and skips
pairs that are already connected. Iteration stops after a pass in which no candidates were
truncated, so no connection is missed.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    isnotnull,
    least,
    lit,
    log2,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from turnout.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    is_run_start,
    parent_indices,
    slice_by_weight,
    concat_ranges,
)
from turnout.llm.corpus import Corpus
from turnout.llm.shingle_sets import SIGNATURE_BITS, ShingleSets, Similarity
from turnout.llm.workspace import materialize, stored_briefly
from turnout.operators.components import connected_components
from turnout.operators.skew import HotKeys, skew_safe_join

# Sets that share a token are compared in tiles with about this many sets per side.
TILE_SIZE = 512

# Groups are split into parts sized so that this many fill one side of a tile.
_PARTS_PER_TILE = 16

# Initial candidate limit per component and tile, and its growth factor per pass.
_FIRST_REACH, _GROWTH = 2, 32
_UNLIMITED = 2**31 - 1


def near_duplicate_components(
    docs: DataFrame, similarity: Similarity = Similarity(), tile: int = TILE_SIZE
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per document.

    Matches are transitive, and ``component_id`` is the smallest id in the connected component.
    Words are split on ASCII whitespace, and A-Z is lowercased. A text with too few words is a
    single shingle, and long texts are shingled in full. Null or blank texts have no shingles and
    never match. The threshold is inclusive. Duplicate rows match like any other duplicates, and
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input returns no rows.
    """
    corpus = Corpus.of(docs)
    labelled = corpus.as_doc_ids(
        _find_components(corpus, similarity, tile), "component"
    )
    return labelled.selectExpr(
        "doc_id", "size AS n_shingles", "component AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the first document of each of the ``near_duplicate_components``, with all columns."""
    corpus = Corpus.of(docs)
    labelled = _find_components(corpus, similarity, TILE_SIZE)
    return corpus.without(
        materialize(labelled.filter("key != component").select("key"), "surplus")
    )


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), tile: int = TILE_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    Pairs have ``a``, ``b`` and ``jaccard``, with each set identified by the id of its first
    document. The second DataFrame maps each ``doc_id`` to that ``leader``. The number of pairs is
    quadratic in the size of a near-duplicate cluster.
    """
    corpus = Corpus.of(docs)
    shingled = ShingleSets.of(corpus, similarity)
    singletons = _build_prefixes(shingled.sets, similarity, tile).withColumn(
        "component", col("key")
    )
    candidates, _ = _generate_candidate_pairs(singletons, similarity, tile, _UNLIMITED)
    edges = reduce(
        corpus.as_doc_ids, ["a", "b"], _verified(candidates, shingled.sets, similarity)
    )
    return edges, corpus.as_doc_ids(shingled.members, "leader").select(
        "doc_id", "leader"
    )


def _find_components(corpus: Corpus, similarity: Similarity, tile: int) -> DataFrame:
    """Label each document with ``component``, the smallest key in its connected component."""
    shingled = ShingleSets.of(corpus, similarity)
    prefixes = _build_prefixes(shingled.sets, similarity, tile)
    nodes = prefixes.select(col("key").alias("node"))
    labels = prefixes.select("key", col("key").alias("component"))
    edges = []
    limit = _FIRST_REACH
    is_complete = False
    while not is_complete:
        candidates, is_complete = _generate_candidate_pairs(
            prefixes.join(labels, "key"), similarity, tile, limit
        )
        if not candidates.isEmpty():
            edges.append(_verified(candidates, shingled.sets, similarity))
            if not edges[-1].isEmpty():
                components = connected_components(
                    nodes, reduce(DataFrame.unionByName, edges)
                )
                labels = materialize(
                    components.select(col("node").alias("key"), "component"), "labels"
                )
        limit = min(limit * _GROWTH, _UNLIMITED)

    labelled = skew_safe_join(
        shingled.members, labels.toDF("leader", "component"), ["leader"], "left"
    )
    return labelled.withColumn("component", coalesce("component", "leader"))


def _build_prefixes(sets: DataFrame, similarity: Similarity, tile: int) -> DataFrame:
    """Compute each set's ``group``, ``part`` and ``prefix``, excluding shingles unique to the set.

    A token packs a shingle's log frequency into the bits above its hash, so rare ones sort first.
    """
    postings = sets.select("key", explode("shingles").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").count().filter(col("count") > 1)
    token = shiftleft(floor(log2("count")), 57) + shiftrightunsigned("shingle", 7)
    n_unshared = col("size") - F.size("tokens")
    prefix_length = similarity.spare(col("size")) + 1 - n_unshared
    with stored_briefly(shared_shingles, "frequencies") as frequencies:
        with_freqs = skew_safe_join(postings, frequencies, ["shingle"], size="count")
        encoded = with_freqs.select("key", token.alias("token"))
        tokens = sort_array(collect_list("token")).alias("tokens")
        with_tokens = (
            encoded.repartition("key").groupBy("key").agg(tokens).join(sets, "key")
        )
        with_prefix = with_tokens.filter(prefix_length > 0).withColumn(
            "prefix", F.slice("tokens", 1, prefix_length)
        )
        group = xxhash64("size", "prefix").alias("group")
        prefixes = materialize(
            with_prefix.select("key", "size", "signature", "prefix", group), "prefixes"
        )

    n_parts = ceil(col("count") / max(tile // _PARTS_PER_TILE, 1))
    with_group_size = skew_safe_join(
        prefixes, prefixes.groupBy("group").count(), ["group"]
    )
    return materialize(
        with_group_size.withColumn("part", pmod(xxhash64("key"), n_parts)).drop(
            "count"
        ),
        "groups",
    )


def _generate_candidate_pairs(
    labelled: DataFrame, similarity: Similarity, tile: int, limit: int
) -> tuple[DataFrame, bool]:
    """Return cross-component candidate pairs (``a``, ``b``) and whether they are exhaustive."""
    groups = labelled.groupBy("group", "part", "size", "prefix").agg(
        collect_list(struct("key", "component", "signature")).alias("members"),
        when(F.min("component") == F.max("component"), F.min("component")).alias(
            "component"
        ),
    )
    with stored_briefly(groups, "groups") as groups:
        postings = groups.select("*", posexplode("prefix").alias("place", "token"))
        # Positional filter: if no earlier token matches, only shingles from this one on can overlap.
        suffix_length = col("size") - similarity.spare(col("size")) - 1
        max_overlap = suffix_length + F.size("prefix") - col("place")
        salt = xxhash64("group", "part").alias("draw")
        postings = postings.select(
            "token", "size", max_overlap.alias("rest"), "members", "component", salt
        )
        buckets = materialize(_find_unresolved_buckets(postings, tile), "buckets")
        tiles = _build_tiles(
            skew_safe_join(postings, buckets, ["token"], size="sets"), limit
        )

        def generate_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in slice_by_weight(batch["sets"].to_numpy() ** 2, 1 << 19):
                    yield expand_member_pairs(batch["groups"][chunk], similarity, limit)

        pairs = tiles.mapInArrow(generate_pairs, "a long, b long, more boolean")
        candidates = materialize(
            pairs.groupBy("a", "b").agg(bool_or("more").alias("more")), "candidates"
        )
    is_complete = (
        candidates.filter("more").isEmpty()
        and buckets.filter(col("rows") > limit).isEmpty()
    )
    return candidates.drop("more"), is_complete


def _find_unresolved_buckets(postings: DataFrame, tile: int) -> DataFrame:
    """Return tokens that span multiple components, with their tile grid's ``rows`` and ``columns``.

    Sets in a token's ``main`` component need no comparison with each other, so they are assigned
    only to columns.
    """
    component_counts = postings.groupBy("token", "component").agg(
        F.sum(F.size("members")).alias("sets")
    )
    n_connected = when(isnotnull("component"), col("sets")).otherwise(0)
    buckets = component_counts.groupBy("token").agg(
        F.sum("sets").alias("sets"),
        max_by("component", n_connected).alias("main"),
        ceil((F.sum("sets") - F.max(n_connected)) / tile).alias("rows"),
        ceil(F.sum("sets") / tile).alias("columns"),
    )
    return buckets.filter(col("rows") > 0)


def _build_tiles(postings: DataFrame, limit: int) -> DataFrame:
    """Collect each tile's ``groups``. Column ``c`` pairs with up to ``limit`` rows from row ``c``."""
    n_rows = col("rows")
    n_columns = col("columns")
    in_main = (col("component") == col("main")).eqNullSafe(True)
    row = when(~in_main, pmod("draw", n_rows))
    column = pmod("draw", n_columns)
    offsets = sequence(lit(0).cast("long"), least(n_rows, lit(limit)) - 1)

    def make_tile_id(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    def get_row_tiles(offset: Column) -> Column:
        paired_columns = sequence(pmod(row - offset, n_rows), n_columns - 1, n_rows)
        return transform(
            F.filter(paired_columns, lambda other: other != column),
            lambda other: make_tile_id(row, other),
        )

    column_tiles = transform(
        offsets, lambda offset: make_tile_id(pmod(column + offset, n_rows), column)
    )
    row_tiles = when(in_main, array()).otherwise(
        flatten(transform(offsets, get_row_tiles))
    )
    group = struct(
        "size",
        "rest",
        col("tile.row").eqNullSafe(row).alias("in_row"),
        (col("tile.column") == column).alias("in_column"),
        "members",
    )
    exploded = postings.withColumn("tile", explode(concat(column_tiles, row_tiles)))
    # Repartition explicitly, or Spark would keep all of a token's tiles in its join partition.
    repartitioned = exploded.repartition("token", "tile")
    tiles = repartitioned.groupBy("token", "tile").agg(
        collect_list(group).alias("groups"), F.sum(F.size("members")).alias("sets")
    )
    return tiles.select("groups", "sets")


def expand_member_pairs(
    tiles: pa.ListArray, similarity: Similarity, limit: int
) -> pa.RecordBatch:
    """Filter the group pairs in each tile and expand those that pass into member pairs."""
    groups = tiles.flatten()
    tile = parent_indices(tiles.value_lengths().to_numpy())
    size, max_overlap, in_row, in_column = (
        field.to_numpy(False) for field in groups.flatten()[:4]
    )
    rows = np.flatnonzero(in_row)
    columns = np.flatnonzero(in_column)
    widths = np.bincount(tile[columns], minlength=len(tiles))
    left = np.repeat(rows, widths[tile[rows]])
    right = columns[
        concat_ranges(sizes_to_offsets(widths)[tile[rows]], widths[tile[rows]])
    ]
    min_overlap = similarity.least_shared(size[left] + size[right])
    can_match = np.minimum(max_overlap[left], max_overlap[right]) >= min_overlap
    left = left[can_match]
    right = right[can_match]
    min_overlap = min_overlap[can_match]

    members = groups.field("members")
    keys, components, signatures = members.flatten().flatten()
    counts = members.value_lengths().to_numpy()
    components = components.to_numpy()
    offsets = sizes_to_offsets(counts)
    pair_counts = counts[left] * counts[right]
    pair_idx = parent_indices(pair_counts)
    a, b = np.divmod(concat_ranges(0, pair_counts), counts[right][pair_idx])
    a = a + offsets[left][pair_idx]
    b = b + offsets[right][pair_idx]
    is_cross_component = components[a] != components[b]
    a = a[is_cross_component]
    b = b[is_cross_component]
    pair_idx = pair_idx[is_cross_component]

    distance = np.zeros(len(pair_idx), np.int64)
    for word in (
        flatten_bytes(signatures)[0].view(np.uint64).reshape(-1, SIGNATURE_BITS // 64).T
    ):
        distance += np.bitwise_count(word[a] ^ word[b])
    within_bound = distance <= (size[left] + size[right] - 2 * min_overlap)[pair_idx]
    a = a[within_bound]
    b = b[within_bound]
    distance = distance[within_bound]
    tile = tile[left][pair_idx[within_bound]]

    # Keep the nearest neighbors with both lower and higher component ids to chain a cluster together.
    ranks = _rank_within_groups(
        distance, components[a] < components[b], components[a], tile
    )
    endpoints = np.sort(keys.to_numpy()[np.stack([a, b])[:, ranks < limit]], axis=0)
    has_more = np.full(endpoints.shape[1], (ranks >= limit).any())
    return pa.record_batch({"a": endpoints[0], "b": endpoints[1], "more": has_more})


def _rank_within_groups(values: np.ndarray, *group_keys: np.ndarray) -> np.ndarray:
    """Return each value's zero-based rank within the group defined by ``group_keys``."""
    order = np.lexsort((values, *group_keys))
    positions = np.arange(len(values))
    is_group_start = np.logical_or.reduce(
        [is_run_start(key[order]) for key in group_keys]
    )
    ranks = np.empty_like(positions)
    ranks[order] = positions - np.maximum.accumulate(positions * is_group_start)
    return ranks


def _verified(
    candidates: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidates that meet the threshold, with their exact ``jaccard`` similarity."""
    pairs = candidates
    for side in "ab":
        side_shingles = sets.select(
            col("key").alias(side), col("shingles").alias(f"of_{side}")
        )
        pairs = HotKeys.of(candidates, [side]).join(pairs, side_shingles)
    total_size = (F.size("of_a") + F.size("of_b")).cast("long").alias("sizes")
    intersection_size = (
        F.size(array_intersect("of_a", "of_b")).cast("long").alias("shared")
    )
    overlaps = materialize(
        pairs.select("a", "b", total_size, intersection_size), "overlaps"
    )
    union_size = col("sizes") - col("shared")
    matches = overlaps.filter(100 * col("shared") >= similarity.percent * union_size)
    return matches.select("a", "b", (col("shared") / union_size).alias("jaccard"))
