"""Audits for strings that fail exact matching only because of case, quotes or whitespace."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, max_by, struct

from turnout.functions.text import normalize_text
from turnout.operators.keyed import union_all
from turnout.operators.skew import skew_safe_join
from turnout.plans.ingest.facts import load_facts
from turnout.plans.serving.lookups import (
    CITIES_LOOKUP,
    EVENT_LOOKUP,
    GROUPS_LOOKUP,
    Lookup,
)
from turnout.plans.serving.tables import load_stored_tables
from turnout.sources.dataset import load
from turnout.sources.scratch import materialize


def find_near_misses(requests: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find each lookup ``argument``, per route, that matches a key only after normalization.

    ``requests`` is its request count, ``close_keys`` is the number of matching keys, and
    ``suggestion`` is the matching key with the most rows, with ties going to the greatest key.
    """
    return union_all(
        _find_lookup_near_misses(lookup, requests, tables[lookup.table.name])
        for lookup in (CITIES_LOOKUP, EVENT_LOOKUP, GROUPS_LOOKUP)
    )


def find_spelling_variants(facts: DataFrame) -> DataFrame:
    """Find topics with multiple spellings, which split their counts in the reports.

    Each variant has its own ``mentions`` count, the most frequent variant as ``usual_topic``, and
    the total across all variants as ``joint_mentions``.
    """
    mentions = facts.select(explode("group_topics").alias("topic"))
    variants = mentions.groupBy("topic").agg(count("*").alias("mentions"))
    variants = materialize(
        variants.withColumn("loose", normalize_text("topic")), "spellings"
    )
    canonical_topics = variants.groupBy("loose").agg(
        max_by("topic", struct("mentions", "topic")).alias("usual_topic"),
        F.sum("mentions").alias("joint_mentions"),
    )
    return (
        skew_safe_join(variants, canonical_topics, ["loose"])
        .filter(col("joint_mentions") > col("mentions"))
        .select("topic", "mentions", "usual_topic", "joint_mentions")
    )


def lookup_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recorded lookups that missed only because of spelling, each with a suggested key."""
    requests = load(spark, data_dir, "lookup_requests")
    return find_near_misses(requests, load_stored_tables(spark, data_dir))


def topic_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's topic spelling variants, each with the most frequent spelling."""
    return find_spelling_variants(load_facts(spark, data_dir))


def _find_lookup_near_misses(
    lookup: Lookup, requests: DataFrame, table: DataFrame
) -> DataFrame:
    request_counts = (
        lookup.calls(requests).groupBy(lookup.key).agg(count("*").alias("requests"))
    )
    stored_keys = table.groupBy(lookup.key).agg(count("*").alias("size"))
    normalized_key = normalize_text(lookup.key).alias("loose")
    suggestions = stored_keys.groupBy(normalized_key).agg(
        count("*").alias("close_keys"),
        max_by(lookup.key, struct("size", lookup.key)).alias("suggestion"),
    )
    misses = request_counts.join(stored_keys, lookup.key, "left_anti").select(
        "*", normalized_key
    )
    return misses.join(suggestions, "loose").select(
        lit(lookup.route).alias("route"),
        col(lookup.key).alias("argument"),
        "requests",
        "close_keys",
        "suggestion",
    )
