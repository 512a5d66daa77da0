"""Publish finalized report windows and RSVP bursts from the activity stream.

The watermark allows rows to arrive up to an hour late. Open windows and bursts are kept in Spark's
state store, so they survive restarts, and each is appended once when it closes.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window

from turnout.functions.clock import GRACE_HOURS, to_timestamp
from turnout.functions.text import is_non_empty
from turnout.plans.reports.definitions import (
    ACTIVITY_REPORT,
    TOP_TOPIC_REPORT,
    US_GROUPS_REPORT,
    Report,
)
from turnout.plans.reports.rolling import build_rolling_report
from turnout.session import setting
from turnout.sources import files
from turnout.sources.dataset import load_stream
from turnout.sources.scratch import scratch_dir
from turnout.streaming.runner import keeping_state, parquet_writer, run_streams

BURST_SESSION_GAP = "10 minutes"
BURST_MIN_ROWS = 3

# The extra millisecond lets a row that is exactly an hour late still extend its session.
_BURST_WATERMARK_DELAY = f"{GRACE_HOURS} hours 1 millisecond"

# Merge sessions within each partition first, to avoid shuffling every row of a burst.
_MERGE_LOCAL_SESSIONS_CONF = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def publish_report(
    report: Report,
    activity: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Append each hourly report window to ``output`` when it closes, and return that table."""
    return _publish(build_rolling_report(report, activity), output, checkpoint, every)


def bursts(activity: DataFrame) -> DataFrame:
    """Sessionize RSVPs per event and keep the sessions with at least ``BURST_MIN_ROWS`` rows.

    A gap longer than ``BURST_SESSION_GAP`` starts a new session.
    """
    valid_rsvps = activity.filter(
        is_non_empty("event_id") & col("ingest_ms").isNotNull()
    )
    return (
        valid_rsvps.select(
            "event_id", "ingest_ms", to_timestamp(col("ingest_ms")).alias("ingest_ts")
        )
        .withWatermark("ingest_ts", _BURST_WATERMARK_DELAY)
        .groupBy("event_id", session_window("ingest_ts", BURST_SESSION_GAP))
        .agg(
            F.min("ingest_ms").alias("first_ms"),
            F.max("ingest_ms").alias("last_ms"),
            count("*").alias("n"),
        )
        .filter(col("n") >= BURST_MIN_ROWS)
        .drop("session_window")
    )


def publish_bursts(
    activity: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> DataFrame:
    """Append each burst to ``output`` when its session window closes, and return that table."""
    with setting(activity.sparkSession, _MERGE_LOCAL_SESSIONS_CONF, "true"):
        return _publish(bursts(activity), output, checkpoint, every)


def stream_activity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity per country for each closed six-hour window."""
    return _publish_from_staged_activity(
        spark, data_dir, partial(publish_report, ACTIVITY_REPORT)
    )


def stream_us_groups_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active groups per US state for each closed three-hour window."""
    return _publish_from_staged_activity(
        spark, data_dir, partial(publish_report, US_GROUPS_REPORT)
    )


def stream_top_topic_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top topic per country for each closed six-hour window."""
    return _publish_from_staged_activity(
        spark, data_dir, partial(publish_report, TOP_TOPIC_REPORT)
    )


def stream_event_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-event RSVP bursts whose session windows have closed."""
    return _publish_from_staged_activity(spark, data_dir, publish_bursts)


def _publish(
    df: DataFrame, output: str, checkpoint: str, every: str | None
) -> DataFrame:
    spark = df.sparkSession
    with keeping_state(spark):
        run_streams({checkpoint: parquet_writer(df, output)}, every)
    return spark.read.schema(df.schema).parquet(output)


def _publish_from_staged_activity(
    spark: SparkSession,
    data_dir: str,
    publish: Callable[[DataFrame, str, str], DataFrame],
) -> DataFrame:
    work_dir = scratch_dir(spark, "published")
    activity = load_stream(spark, data_dir, "staged_activity")
    return publish(
        activity, files.join(work_dir, "table"), files.join(work_dir, "checkpoint")
    )
