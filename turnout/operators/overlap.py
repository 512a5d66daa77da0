"""Find owners that share at least two items, such as groups that share members.

A self-join on item is quadratic in the item's popularity, and nearly all of that work is wasted on
pairs that share nothing else. Both operators avoid this cost and return exact results.

``owner_items`` has one row per distinct ``owner`` and ``item``, and should be cheap to scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from turnout.operators.skew import skew_safe_join, repartition_by_keys
from turnout.sources.scratch import materialize

# The self-join is split into tiles of about this many owners per side, with one join key per tile.
OWNERS_PER_TILE = 500


def find_overlapping_pairs(
    owner_items: DataFrame, tile_owners: int = OWNERS_PER_TILE
) -> DataFrame:
    """Return owner pairs ``a < b`` that share two or more items, with the count in ``shared``.

    Uses prefix filtering: each owner's most popular item is excluded from the self-join. The less
    popular of two shared items is never excluded, so no qualifying pair is missed, while an item
    common to all owners generates no candidates. A final lookup counts the excluded item.
    """
    with_degrees = materialize(_with_degree(owner_items, "item"), "ranked-holdings")
    top_items = with_degrees.groupBy("owner").agg(
        F.max(struct("item_degree", "item")).alias("top")
    )
    prefix_items = skew_safe_join(with_degrees, top_items, ["owner"]).filter(
        col("item") != col("top.item")
    )

    num_tiles = ceil(col("item_degree") / tile_owners)
    tiled = prefix_items.select(
        "item",
        struct("top", "owner").alias("side"),
        pmod(xxhash64("owner"), num_tiles).alias("own_tile"),
        explode(sequence(lit(0), num_tiles - 1)).alias("other_tile"),
    )
    left = repartition_by_keys(
        tiled.toDF("item", "low", "row", "column"), "item", "row", "column"
    )
    right = tiled.toDF("item", "high", "column", "row")
    candidate_pairs = (
        left.join(right.hint("shuffle_hash"), ["item", "row", "column"])
        .filter(col("low") < col("high"))
        .groupBy(
            col("low.owner").alias("other"),
            col("low.top.item").alias("item"),
            col("high.owner").alias("owner"),
        )
        .count()
    )

    # The owner with the lower-ranked top item cannot have the other's, unless it is the same item.
    item_lookup = with_degrees.select("owner", "item", lit(1).alias("set_aside"))
    return (
        skew_safe_join(
            materialize(candidate_pairs, "met"), item_lookup, ["owner", "item"], "left"
        )
        .select(
            least("owner", "other").alias("a"),
            greatest("owner", "other").alias("b"),
            (col("count") + coalesce("set_aside", lit(0))).alias("shared"),
        )
        .filter(col("shared") >= 2)
    )


def build_overlap_edges(owner_items: DataFrame) -> DataFrame:
    """Build a sparse edge list ``a``, ``b`` with the connectivity of ``find_overlapping_pairs``.

    Two owners and two shared items form a 4-cycle. Each cycle is found from its highest-degree
    node, along two-hop paths through lower-ranked nodes only, so no high-degree owner or item is
    the midpoint of many paths (Chiba and Nishizeki, 1985). Owners that share the same two items
    are linked to a single anchor owner instead of pairwise.
    """
    with_degrees = materialize(
        _with_degree(_with_degree(owner_items, "item"), "owner"), "graded-holdings"
    )
    ranked_edges = with_degrees.select(
        *(
            struct(
                col(f"{side}_degree").alias("degree"),
                lit(side == "owner").alias("is_owner"),
                col(side).alias("id"),
            ).alias(side)
            for side in ("owner", "item")
        )
    )
    owner_paths = _find_two_hop_paths(ranked_edges, middle="item", end="owner")
    direct_edges = owner_paths.groupBy("start", "end").count().filter(col("count") >= 2)

    item_paths = _find_two_hop_paths(ranked_edges, middle="owner", end="item")
    anchors = item_paths.groupBy("start", "end").agg(
        F.min("middle").alias("anchor"), count("*").alias("count")
    )
    anchor_edges = skew_safe_join(
        item_paths, anchors.filter(col("count") >= 2), ["start", "end"]
    )
    return (
        direct_edges.select("start", "end")
        .union(anchor_edges.select("anchor", "middle"))
        .toDF("a", "b")
    )


def _with_degree(owner_items: DataFrame, side: str) -> DataFrame:
    """Add ``<side>_degree`` and drop nodes of degree 1, which cannot be part of an overlap."""
    degrees = owner_items.groupBy(side).agg(count("*").alias(f"{side}_degree"))
    return skew_safe_join(
        owner_items, degrees.filter(col(f"{side}_degree") >= 2), [side]
    )


def _find_two_hop_paths(ranked_edges: DataFrame, middle: str, end: str) -> DataFrame:
    """Return all paths ``start``, ``middle``, ``end`` in which ``start`` has the highest rank."""
    second_hops = ranked_edges.select(
        col(f"{middle}.id").alias("middle"), col(end).alias("end")
    )
    first_hops = ranked_edges.filter(col(end) > col(middle)).select(
        col(f"{middle}.id").alias("middle"), col(end).alias("start")
    )
    paths = skew_safe_join(second_hops, first_hops, ["middle"]).filter(
        col("end") < col("start")
    )
    return paths.select(
        col("start.id").alias("start"), "middle", col("end.id").alias("end")
    )
