"""Reconciliation of the activity report's count with its source rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from turnout.defaults import AS_OF
from turnout.functions.clock import ReportWindow, timestamp_literal
from turnout.functions.text import empty_to_null, join_topics
from turnout.plans.ingest.facts import load_facts
from turnout.plans.reports.definitions import ACTIVITY_REPORT


def audit_activity_coverage(facts: DataFrame, window: ReportWindow) -> DataFrame:
    """Count the window's excluded and reported rows per country, and break down those reported."""
    start = timestamp_literal(window.start_ms)
    end = timestamp_literal(window.end_ms)
    report_status = (
        when(col("ingest_ts").isin(start, end), "on_bound")
        .when(join_topics("group_topics").isNull(), "no_topics")
        .otherwise("reported")
    )
    classified_df = facts.filter(col("ingest_ts").between(start, end)).withColumn(
        "fate", report_status
    )
    is_reported = col("fate") == "reported"
    return classified_df.groupBy(empty_to_null("country").alias("country")).agg(
        count("*").alias("total"),
        count_if(col("fate") == "on_bound").alias("on_bound"),
        count_if(col("fate") == "no_topics").alias("no_topics"),
        count_if(is_reported).alias("reported"),
        count_if(is_reported & (col("response") == "no")).alias("declines"),
        count_distinct(when(is_reported, col("rsvp_id"))).alias("distinct_rsvps"),
        count_distinct(when(is_reported, empty_to_null("event_id"))).alias(
            "distinct_events"
        ),
    )


def report_coverage_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Reconcile the six-hour count with dropped rows, declines, and distinct RSVPs and events."""
    window = ReportWindow.before(as_of, ACTIVITY_REPORT.hours)
    return audit_activity_coverage(load_facts(spark, data_dir), window)
