"""The three reports over hourly sliding windows, for batch or streaming input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_millis, when, window

from turnout.functions.clock import GRACE_HOURS, HOUR_MS, to_timestamp
from turnout.plans.reports.definitions import (
    ACTIVITY_REPORT,
    TOP_TOPIC_REPORT,
    US_GROUPS_REPORT,
    Report,
)
from turnout.sources.dataset import load


def build_rolling_report(
    report: Report, activity: DataFrame, hours: int | None = None
) -> DataFrame:
    """Build the report over sliding windows ending on each UTC hour.

    Each window matches the equivalent point-in-time report. Mentions are pre-aggregated by hour, so
    only the hourly counts are expanded into the overlapping windows. The window start is exclusive.

    When streaming, a window is emitted once the watermark reaches its end, after a one-hour grace
    period. Only rows counted by the report advance the watermark.
    """
    mentions = report.mentions(activity).withColumn(
        "ingest_ts", to_timestamp(col("ingest_ms"))
    )
    hourly_counts = (
        mentions.withWatermark("ingest_ts", f"{GRACE_HOURS} hours")
        .groupBy(window("ingest_ts", "1 hour"), "entry_key", "item")
        .agg(
            count("*").alias("in_hour"),
            count_if(col("ingest_ms") % HOUR_MS != 0).alias("past_its_start"),
        )
    )
    windowed_counts = hourly_counts.withColumn(
        "hour_ms", unix_millis("window.start")
    ).select(
        window("window", f"{report.hours if hours is None else hours} hours", "1 hour"),
        "hour_ms",
        "entry_key",
        "item",
        "in_hour",
        "past_its_start",
    )
    is_first_hour = col("hour_ms") == unix_millis("window.start")
    partial_count = when(is_first_hour, col("past_its_start")).otherwise(col("in_hour"))
    counts = windowed_counts.withColumn("n", partial_count).filter(col("n") > 0)
    if report.needs_totals:
        counts = counts.groupBy("window", "entry_key", "item").agg(
            F.sum("n").alias("n")
        )
    result = report.result(counts, "window")
    return result.select(
        unix_millis("window.end").alias("window_end_ms"), *result.columns[1:]
    )


def rolling_activity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activity per country over six-hour sliding windows for the full history."""
    return build_rolling_report(
        ACTIVITY_REPORT, load(spark, data_dir, "staged_activity")
    )


def rolling_us_groups_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active groups per US state over three-hour sliding windows for the full history."""
    return build_rolling_report(
        US_GROUPS_REPORT, load(spark, data_dir, "staged_activity")
    )


def rolling_top_topic_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top topic per country over six-hour sliding windows for the full history."""
    return build_rolling_report(
        TOP_TOPIC_REPORT, load(spark, data_dir, "staged_activity")
    )
