"""Point-in-time versions of the three reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from turnout.defaults import AS_OF
from turnout.functions.clock import ReportWindow, utc_date
from turnout.plans.reports.definitions import (
    ACTIVITY_REPORT,
    TOP_TOPIC_REPORT,
    US_GROUPS_REPORT,
    Report,
    count_mentions,
)
from turnout.sources.dataset import load


def filter_to_window(activity: DataFrame, window: ReportWindow) -> DataFrame:
    """Filter rows to the window (both bounds exclusive), pruning date partitions if present."""
    if "ingest_date" in activity.columns:
        start_date = utc_date(lit(window.start_ms))
        end_date = utc_date(lit(window.end_ms - 1))
        activity = activity.filter(col("ingest_date").between(start_date, end_date))
    return activity.filter(window.strictly_holds(col("ingest_ms")))


def build_report_as_of(
    report: Report, activity: DataFrame, as_of: datetime, hours: int | None = None
) -> DataFrame:
    """Build a report over the last full hours before ``as_of``, excluding the latest full hour."""
    window = ReportWindow.before(as_of, report.hours if hours is None else hours)
    return report.result(
        count_mentions(report.mentions(filter_to_window(activity, window)))
    )


def activity_by_country(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    hours: int | None = None,
) -> DataFrame:
    """Count RSVP rows per country, over six hours by default."""
    return build_report_as_of(
        ACTIVITY_REPORT, load(spark, data_dir, "staged_activity"), as_of, hours
    )


def us_groups_by_state(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    hours: int | None = None,
) -> DataFrame:
    """List active group names per US state code, over three hours by default."""
    return build_report_as_of(
        US_GROUPS_REPORT, load(spark, data_dir, "staged_activity"), as_of, hours
    )


def top_topic_by_country(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    hours: int | None = None,
) -> DataFrame:
    """Return each country's top topic by RSVP count, over six hours by default."""
    return build_report_as_of(
        TOP_TOPIC_REPORT, load(spark, data_dir, "staged_activity"), as_of, hours
    )
