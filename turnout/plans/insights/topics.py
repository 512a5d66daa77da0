"""Topic frequency, trend and co-occurrence analyses."""

import math
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    reverse,
    size,
)

from turnout.defaults import AS_OF
from turnout.functions.clock import ReportWindow
from turnout.functions.text import (
    distinct_topics,
    empty_to_null,
    is_non_empty,
    split_topics,
)
from turnout.operators.itemsets import find_frequent_itemsets
from turnout.operators.keyed import last_by_key, null_safe_join, top_n_by_key
from turnout.operators.overlap import find_overlapping_pairs
from turnout.operators.similarity import find_similar_sets
from turnout.operators.skew import skew_safe_join
from turnout.plans.ingest.facts import load_facts
from turnout.plans.reports.definitions import TOP_TOPIC_REPORT
from turnout.plans.reports.single import filter_to_window
from turnout.schemas import ARRIVAL_ORDER
from turnout.sources.dataset import load
from turnout.sources.scratch import materialize

TOP_N = 5
MIN_SIMILARITY = Fraction(3, 5)
FREQUENT_MIN_GROUPS = 3
FREQUENT_MIN_SHARE = Fraction(2, 1000)
FREQUENT_MAX_TOPICS = 4


def get_current_topics(facts: DataFrame) -> DataFrame:
    """Return the sorted, distinct, non-empty ``topics`` of the latest RSVP per ``group_id``."""
    valid_facts = facts.filter(col("group_id").isNotNull())
    latest = last_by_key(
        valid_facts.select("group_id", "group_topics", *ARRIVAL_ORDER), ["group_id"]
    )
    return latest.select("group_id", distinct_topics("group_topics").alias("topics"))


def materialize_groups_with_topics(facts: DataFrame) -> DataFrame:
    """Materialize ``get_current_topics`` for reuse, excluding groups with no topics."""
    return materialize(
        get_current_topics(facts).filter(size("topics") > 0), "group-topics"
    )


def count_groups_by_topic(groups: DataFrame) -> DataFrame:
    """Return each ``topic`` with ``group_count``, the number of groups that list it."""
    group_topics = groups.select(explode("topics").alias("topic"))
    return group_topics.groupBy("topic").agg(count("*").alias("group_count"))


def compute_topic_frequencies(activity: DataFrame) -> DataFrame:
    """Compute each topic's mention count per country and its share of the country's total."""
    counts = (
        activity.filter(is_non_empty("topics"))
        .select(
            empty_to_null("country").alias("country"), explode(split_topics("topics"))
        )
        .groupBy("country", col("col").alias("topic"))
        .agg(count("*").alias("n"))
    )
    totals = counts.groupBy("country").agg(F.sum("n").alias("total"))
    share = col("n") / col("total")
    return null_safe_join(counts, totals, ["country"]).select(
        *counts.columns, share.alias("share")
    )


def find_rising_topics(
    activity: DataFrame, window: ReportWindow, top_n: int = TOP_N
) -> DataFrame:
    """Return each country's top topics by increase in mentions over the previous window."""
    previous_window = window.previous()
    recent_activity = filter_to_window(
        activity, ReportWindow(previous_window.start_ms, window.end_ms)
    )
    ingest_time = col("ingest_ms")
    counts = (
        TOP_TOPIC_REPORT.mentions(recent_activity)
        .groupBy(col("entry_key").alias("country"), col("item").alias("topic"))
        .agg(
            count_if(window.strictly_holds(ingest_time)).alias("n"),
            count_if(previous_window.strictly_holds(ingest_time)).alias("n_before"),
        )
        .withColumn("rise", col("n") - col("n_before"))
    )
    order_by = [desc("rise"), desc("topic")]
    top_topics = top_n_by_key(
        counts.filter(col("rise") > 0), ["country"], order_by, top_n
    )
    return top_topics.select("country", "place", "topic", "n", "n_before", "rise")


def find_cooccurring_pairs(groups: DataFrame) -> DataFrame:
    """Return ``(topic, related_topic)`` pairs listed by at least two groups, in both directions."""
    group_topics = groups.select(
        explode("topics").alias("owner"), col("group_id").alias("item")
    )
    symmetric_pairs_expr = "stack(2, a, b, b, a) AS (topic, related_topic)"
    return find_overlapping_pairs(group_topics).selectExpr(
        symmetric_pairs_expr, "shared"
    )


def find_related_topics(groups: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each topic's most frequently co-occurring topics, with their lift.

    Pairs listed by only one group are ranked by name descending, so only the last ``top_n + 1``
    names in each sorted list can qualify that way. This avoids a full self-join of long lists.
    """
    fallback_pairs = (
        groups.withColumn("greatest", F.slice(reverse("topics"), 1, top_n + 1))
        .select(explode("topics").alias("topic"), "greatest")
        .select(
            "topic", explode("greatest").alias("related_topic"), lit(1).alias("shared")
        )
        .filter(col("topic") != col("related_topic"))
    )
    pairs = (
        find_cooccurring_pairs(groups)
        .unionByName(fallback_pairs)
        .groupBy("topic", "related_topic")
        .agg(F.max("shared").alias("shared_groups"))
    )
    top_pairs = top_n_by_key(
        pairs, ["topic"], [desc("shared_groups"), desc("related_topic")], top_n
    )
    top_pairs = materialize(top_pairs, "companions")
    group_counts = count_groups_by_topic(groups)
    for side in ("topic", "related_topic"):
        top_pairs = skew_safe_join(
            top_pairs, group_counts.toDF(side, f"{side}_groups"), [side]
        )
    expected_count = col("topic_groups") / groups.count() * col("related_topic_groups")
    lift = col("shared_groups") / expected_count
    return top_pairs.select(
        "topic", "place", "related_topic", "shared_groups", lift.alias("lift")
    )


def find_frequent_topic_sets(groups: DataFrame) -> DataFrame:
    """Find itemsets of two to four topics that meet the minimum support across groups."""
    num_groups = groups.count()
    min_count = max(FREQUENT_MIN_GROUPS, math.ceil(num_groups * FREQUENT_MIN_SHARE))
    return find_frequent_itemsets(
        groups.toDF("id", "items"), num_groups, min_count, FREQUENT_MAX_TOPICS
    ).select(
        *(get("items", i).alias(f"topic_{i + 1}") for i in range(FREQUENT_MAX_TOPICS)),
        col("n").alias("group_count"),
        (col("n") / num_groups).alias("support"),
    )


def find_similar_groups(groups: DataFrame, max_matches: int = TOP_N) -> DataFrame:
    """Return up to ``max_matches`` groups with similar topic sets for each group."""
    matches = find_similar_sets(groups.toDF("id", "items"), MIN_SIMILARITY, max_matches)
    return matches.toDF("group_id", "similar_group_id", "similarity")


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topic frequencies per country over all staged activity."""
    return compute_topic_frequencies(load(spark, data_dir, "staged_activity"))


def trending_topics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each country's five fastest-rising topics in the six-hour report window."""
    window = ReportWindow.before(as_of, TOP_TOPIC_REPORT.hours)
    return find_rising_topics(load(spark, data_dir, "staged_activity"), window)


def related_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-occurring topics for each topic."""
    return find_related_topics(
        materialize_groups_with_topics(load_facts(spark, data_dir))
    )


def frequent_topic_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topic sets listed by at least three groups and 0.2% of all groups with topics."""
    return find_frequent_topic_sets(
        materialize_groups_with_topics(load_facts(spark, data_dir))
    )


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five matches per group with a topic Jaccard similarity of at least 0.6."""
    return find_similar_groups(
        materialize_groups_with_topics(load_facts(spark, data_dir))
    )
