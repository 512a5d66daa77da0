"""Approximate counts using fixed-size sketches, to avoid shuffling every distinct value."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from turnout.functions.clock import HOUR_MS, floor_to
from turnout.functions.text import empty_to_null, is_non_empty
from turnout.plans.ingest.facts import load_facts
from turnout.schemas import LONG, STRING, struct_of
from turnout.session import setting
from turnout.sources import files
from turnout.sources.dataset import load
from turnout.sources.scratch import materialize, scratch_dir
from turnout.sources.tables import KeyedTable, UpsertTable

# 2**14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
REGISTER_BITS = 14

# This many counters keep a topic's count error below 0.2% of all mentions. A 1.5% threshold
# therefore returns every topic with at least 2% and none below 1%, so fewer than 100 qualify.
TOPIC_COUNTERS = 2_000
HEAVY_SHARE = 0.015
_HEAVY_TOPICS = 100

# Above this many grouping keys, a task falls back to sort-based aggregation.
# The default of 128 is below the number of countries.
_AGG_FALLBACK_CONF = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "1024"

_SUMMARY_SCHEMA = struct_of(hour_ms=LONG, country=STRING, n=LONG, events=BinaryType())
_SUMMARY_KEY = ("hour_ms", "country")


def estimate_reach(facts: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct members, events and groups per country."""

    def approx_distinct(ids: Column | str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(ids, REGISTER_BITS))

    reach = facts.groupBy(empty_to_null("country").alias("country")).agg(
        count("*").alias("n"),
        approx_distinct("member_id").alias("member_count"),
        approx_distinct(empty_to_null("event_id")).alias("event_count"),
        approx_distinct("group_id").alias("group_count"),
    )
    with setting(facts.sparkSession, *_AGG_FALLBACK_CONF):
        return materialize(reach, "reach")


def upsert_hourly_summaries(
    activity: DataFrame, path: str, run_id: str | None = None
) -> None:
    """Merge activity into a table with one row count and event ID sketch per hour and country.

    Idempotent per ``run_id``: repeating a committed run is a no-op. The ID defaults to a checksum
    of the rows being merged.
    """
    spark = activity.sparkSession
    valid_activity = activity.filter(
        is_non_empty("event_id") & col("ingest_ms").isNotNull()
    )
    hourly = valid_activity.groupBy(
        floor_to(col("ingest_ms"), HOUR_MS).alias("hour_ms"),
        empty_to_null("country").alias("country"),
    ).agg(
        count("*").alias("n"),
        hll_sketch_agg("event_id", REGISTER_BITS).alias("events"),
        F.sum(xxhash64("event_id", "ingest_ms", "country").cast("decimal(28)")).alias(
            "checksum"
        ),
    )
    with setting(spark, *_AGG_FALLBACK_CONF):
        updates = materialize(hourly, "added-summaries")
    run_id = run_id or str(updates.agg(F.sum("checksum")).first()[0])

    summaries, runs = _open_summary_tables(spark, path)
    version = runs.version()
    if runs.read(version).filter(col("run") == run_id).isEmpty():
        combined = updates.drop("checksum").unionByName(
            summaries.read_matching(updates, version)
        )
        merged = combined.groupBy(*_SUMMARY_KEY).agg(
            F.sum("n"), hll_union_agg("events")
        )
        summaries.commit(merged.toDF(*_SUMMARY_SCHEMA.names), version + 1)
        runs.commit(spark.range(0, 1, 1, 1).withColumn("run", lit(run_id)), version + 1)


def estimate_rolling_events(
    spark: SparkSession, path: str, hours: int = 6
) -> DataFrame:
    """Roll up stored summaries into row and approximate event counts per window and country."""
    hour_start = col("hour_ms")
    window_ends = explode(
        sequence(hour_start + HOUR_MS, hour_start + hours * HOUR_MS, lit(HOUR_MS))
    )
    summaries, runs = _open_summary_tables(spark, path)
    return (
        summaries.read(runs.version())
        .withColumn("window_end_ms", window_ends)
        .groupBy("window_end_ms", "country")
        .agg(
            F.sum("n").alias("n"),
            hll_sketch_estimate(hll_union_agg("events")).alias("event_count"),
        )
    )


def estimate_heavy_topics(facts: DataFrame) -> DataFrame:
    """Return each country's heavy-hitter topics with approximate mention counts."""
    mentions = facts.filter(is_non_empty("country")).select(
        "country", explode("group_topics").alias("topic")
    )
    top_k_by_country = (
        mentions.filter(is_non_empty("topic"))
        .groupBy("country")
        .agg(
            expr(f"approx_top_k(topic, {_HEAVY_TOPICS}, {TOPIC_COUNTERS})").alias(
                "leaders"
            ),
            count("*").alias("total"),
        )
    )
    candidates = top_k_by_country.select(
        "country", inline("leaders").alias("topic", "n"), "total"
    )
    with setting(facts.sparkSession, *_AGG_FALLBACK_CONF):
        return materialize(
            candidates.filter(col("n") >= HEAVY_SHARE * col("total")), "heavy"
        )


def approx_reach_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct members, events and groups per country in the archive."""
    return estimate_reach(load_facts(spark, data_dir))


def approx_rolling_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active events per country in each six-hour window (start inclusive)."""
    path = scratch_dir(spark, "hourly-summaries")
    upsert_hourly_summaries(load(spark, data_dir, "staged_activity"), path)
    return estimate_rolling_events(spark, path)


def approx_heavy_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topics with roughly 2% or more of each country's mentions in the archive."""
    return estimate_heavy_topics(load_facts(spark, data_dir))


def _open_summary_tables(
    spark: SparkSession, path: str
) -> tuple[UpsertTable, KeyedTable]:
    """Open the summaries and runs tables. A run is committed once it is in the runs table."""
    return (
        UpsertTable(
            spark, files.join(path, "summaries"), _SUMMARY_SCHEMA, _SUMMARY_KEY
        ),
        KeyedTable(spark, files.join(path, "runs"), struct_of(run=STRING), ["run"]),
    )
