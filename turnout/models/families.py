"""Cluster co-occurring topics into families and aggregate the topic report by family.

Clustering has two steps. First, each topic is linked to a more popular topic that it strongly
co-occurs with, forming trees. Then each group votes for the tree containing the most of its topics,
and each topic is reassigned by the weighted vote of its groups. The vote absorbs rare topics and
eliminates spurious trees supported by only a few groups.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, max_by, size, struct

from turnout.defaults import AS_OF
from turnout.functions.clock import ReportWindow, timestamp_literal
from turnout.functions.text import empty_to_null
from turnout.operators.components import connected_components
from turnout.operators.keyed import last_by_key
from turnout.operators.skew import skew_safe_join
from turnout.plans.ingest.facts import load_facts
from turnout.plans.insights.topics import (
    materialize_groups_with_topics,
    find_cooccurring_pairs,
    count_groups_by_topic,
)
from turnout.plans.reports.definitions import TOP_TOPIC_REPORT
from turnout.sources.scratch import materialize

# Minimum confidence (share of the topic's groups) and lift required to link a topic to a parent.
PARENT_MIN_SHARE = 0.25
PARENT_MIN_LIFT = 2.0


def build_topic_families(groups: DataFrame) -> DataFrame:
    """Assign each ``topic`` to a ``family``, named after the family's most frequent topic.

    ``family_size`` is the number of topics in the family, ``group_count`` the number of groups that
    list the topic, and ``affinity`` the fraction of those groups that voted for the family.
    """
    topic_counts = materialize(count_groups_by_topic(groups), "topics")
    nodes = topic_counts.select(col("topic").alias("node"))
    trees = connected_components(nodes, _find_parent_links(groups, topic_counts))

    assignments = _assign_trees_by_group_vote(
        groups, trees.toDF("topic", "tree", "tree_size")
    )
    family_members = materialize(
        assignments.join(topic_counts, "topic"), "family-members"
    )
    families = family_members.groupBy("tree").agg(
        max_by("topic", struct("group_count", "topic")).alias("family"),
        count("*").alias("family_size"),
    )
    affinity = col("leaning") / col("group_count")
    return skew_safe_join(family_members, families, ["tree"]).select(
        "topic", "family", "family_size", "group_count", affinity.alias("affinity")
    )


def get_top_families(
    facts: DataFrame, families: DataFrame, window: ReportWindow
) -> DataFrame:
    """Return each country's top ``family`` in the window, with mention count ``n`` and ``share``.

    A topic that no group lists any more is treated as its own family. Ties go to the name that
    sorts last.
    """
    ingest_ts = col("ingest_ts")
    mentions = (
        facts.filter(
            (ingest_ts > timestamp_literal(window.start_ms))
            & (ingest_ts < timestamp_literal(window.end_ms))
        )
        .select(
            empty_to_null("country").alias("country"),
            explode("group_topics").alias("topic"),
        )
        .filter(col("topic") != "")
        .groupBy("country", "topic")
        .count()
    )
    family_mentions = (
        mentions.join(families, "topic", "left")
        .groupBy("country", coalesce("family", "topic").alias("family"))
        .agg(F.sum("count").alias("n"))
    )
    top_family = F.max(struct("n", "family"))
    return family_mentions.groupBy("country").agg(
        top_family["family"].alias("family"),
        top_family["n"].alias("n"),
        (top_family["n"] / F.sum("n")).alias("share"),
    )


def topic_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic-to-family mapping used to aggregate topic reports by family."""
    return build_topic_families(
        materialize_groups_with_topics(load_facts(spark, data_dir))
    )


def top_family_by_country(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each country's most mentioned topic family in the six-hour report window."""
    window = ReportWindow.before(as_of, TOP_TOPIC_REPORT.hours)
    return get_top_families(
        load_facts(spark, data_dir), topic_families(spark, data_dir), window
    )


def _find_parent_links(groups: DataFrame, topic_counts: DataFrame) -> DataFrame:
    """Link each topic ``a`` to the more popular topic ``b`` with the largest excess co-occurrence.

    Excess is the observed count minus the count expected by chance. Links require a minimum lift so
    that ubiquitous topics do not merge unrelated families.
    """
    pairs = find_cooccurring_pairs(groups).toDF("a", "b", "shared")
    for side in ("a", "b"):
        pairs = skew_safe_join(pairs, topic_counts.toDF(side, f"{side}_groups"), [side])
    observed = col("shared")
    expected = col("a_groups") / groups.count() * col("b_groups")
    candidates = pairs.withColumn("excess", observed - expected).filter(
        (struct("b_groups", "b") > struct("a_groups", "a"))
        & (observed >= PARENT_MIN_SHARE * col("a_groups"))
        & (observed >= PARENT_MIN_LIFT * expected)
    )
    return last_by_key(
        candidates.select("a", "b", "excess"), ["a"], ["excess", "b"]
    ).drop("excess")


def _assign_trees_by_group_vote(groups: DataFrame, trees: DataFrame) -> DataFrame:
    """Assign each ``topic`` to a ``tree`` by the weighted vote of its groups.

    ``leaning`` is the number of those groups that voted for the winning tree.
    """
    tree_cols = ["tree_size", "tree"]
    group_topics = groups.select("group_id", explode("topics").alias("topic"))
    group_tree_counts = (
        skew_safe_join(group_topics, trees, ["topic"])
        .groupBy("group_id", *tree_cols)
        .count()
    )
    top_tree_by_group = last_by_key(
        group_tree_counts, ["group_id"], ["count", *tree_cols]
    )
    # Down-weight groups whose topics span many trees. Decimals make the sum order-independent.
    vote_weight = (
        (col("count") / size("topics")).cast("decimal(7, 6)").alias("conviction")
    )
    votes = (
        groups.join(top_tree_by_group, "group_id")
        .select(explode("topics").alias("topic"), *tree_cols, vote_weight)
        .groupBy("topic", *tree_cols)
        .agg(count("*").alias("leaning"), F.sum("conviction").alias("votes"))
    )
    return last_by_key(votes, ["topic"], ["votes", *tree_cols])
