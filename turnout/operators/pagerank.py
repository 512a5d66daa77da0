"""PageRank over a weighted, directed graph."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from turnout.operators.skew import HotKeys, skew_safe_join
from turnout.session import is_broadcastable
from turnout.sources.scratch import materialize

# Iterations between score checkpoints, which bound plan size and recomputation after executor loss.
_CHECKPOINT_INTERVAL = 10


def page_rank(
    nodes: DataFrame, edges: DataFrame, steps: int, damping: float = 0.85
) -> DataFrame:
    """Compute each ``node``'s ``score`` after exactly ``steps`` iterations from uniform scores.

    ``edges`` has one row per ``source`` and ``target``, with a ``weight``. Dangling nodes (those
    without outgoing edges) distribute their score uniformly over all nodes.

    Each score is the sum of a base score common to all nodes and contributions from incoming edges.
    The base is stored as a virtual node, so an iteration is one join and one aggregation, with no
    global sum to wait for between iterations.
    """
    nodes = materialize(nodes, "nodes")
    num_nodes = nodes.count()
    if not num_nodes:
        return nodes.withColumn("score", lit(0.0))

    transitions = materialize(
        _build_transitions(nodes, materialize(edges, "edges"), num_nodes, damping),
        "moves",
    )
    join_transitions = _choose_join_strategy(transitions)
    scores = nodes.sparkSession.range(0, 1, 1, 1).select(
        col("id").alias("node"),
        lit(True).alias("is_base"),
        lit(1 / num_nodes).alias("score"),
    )
    incoming_score = F.sum(col("score") * col("share")).alias("score")
    target_keys = col("target").alias("node"), col("to_base").alias("is_base")
    for step in range(1, steps + 1):
        scores = join_transitions(scores).groupBy(*target_keys).agg(incoming_score)
        if step % _CHECKPOINT_INTERVAL == 0 or step == steps:
            scores = materialize(scores, "scores")

    base_score = scores.filter("is_base").select("score").scalar()
    contributions = nodes.join(scores.filter(~col("is_base")), "node", "left")
    return contributions.select(
        "node", (coalesce("score", lit(0.0)) + base_score).alias("score")
    )


def _choose_join_strategy(transitions: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function joining scores to ``transitions``, whose exchange is reused across steps."""
    join_keys = ["node", "is_base"]
    if is_broadcastable(transitions):
        return partial(transitions.join, on=join_keys)
    # A shuffle hash join built on the scores avoids re-sorting the transitions in every iteration.
    return partial(
        HotKeys.of(transitions, join_keys).join, transitions, hint="shuffle_hash"
    )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build the transition matrix: the ``share`` of a node's or the base's score sent per target."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    edge_transitions = skew_safe_join(edges, out_weights, ["source"]).select(
        col("source").alias("node"),
        "target",
        lit(False).alias("to_base"),
        (damping * col("weight") / col("total")).alias("share"),
    )
    teleport_prob = when(col("total").isNull(), 1.0).otherwise(1 - damping)
    base_transitions = nodes.join(
        out_weights.withColumnRenamed("source", "node"), "node", "left"
    ).select(
        "node",
        lit(0).cast("long").alias("target"),
        lit(True).alias("to_base"),
        (teleport_prob / num_nodes).alias("share"),
    )
    # The base is part of every node's score, so its outgoing shares are the sum over all nodes.
    sources = array(
        struct("node", lit(False).alias("is_base")),
        struct(lit(0).cast("long").alias("node"), lit(True).alias("is_base")),
    )
    return (
        edge_transitions.unionByName(base_transitions)
        .select(inline(sources), "target", "to_base", "share")
        .groupBy("node", "is_base", "target", "to_base")
        .agg(F.sum("share").alias("share"))
    )
