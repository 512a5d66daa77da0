"""Ingestion jobs that publish the raw feed to the log, stage activity CSV and tail the log.

A job with a quarantine runs two queries over its source, one for valid and one for malformed rows.
All jobs use Spark's built-in sinks, so file output is exactly-once across restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from turnout.functions.clock import ingest_ms
from turnout.functions.json_text import is_json_object
from turnout.plans.ingest.activity import ACTIVITY_FACTS, build_activity_rows
from turnout.plans.ingest.archive import filter_malformed_messages
from turnout.plans.ingest.facts import parse_facts, parse_valid_facts
from turnout.sources import files
from turnout.sources.activity import activity_csv_writer, read_activity_csv
from turnout.sources.dataset import table_path
from turnout.sources.feed import Feed, NumberedFeed
from turnout.sources.log import FileLog, Log
from turnout.sources.scratch import scratch_dir
from turnout.streaming.runner import run_streams


def publish_feed(
    spark: SparkSession,
    feed: Feed,
    log: Log,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Publish each line that is a single JSON object to the log, unchanged.

    Empty lines are the feed's keep-alive and are dropped. Any other line is quarantined.
    """
    lines = feed.stream(spark)
    writers = {
        files.join(checkpoint, "log"): log.writer(
            lines.filter(is_json_object(col("value")))
        ),
        files.join(checkpoint, "quarantine"): FileLog(quarantine).writer(
            filter_malformed_messages(lines)
        ),
    }
    run_streams(writers, every)


def stage_activity(
    spark: SparkSession,
    log: Log,
    output: str,
    quarantine: str | None,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Append one CSV row per valid message from the start of the log, and quarantine the rest.

    A log written only by ``publish_feed`` needs no quarantine, which saves a scan.
    """
    messages = log.stream(spark)
    writers = {}
    if quarantine:
        quarantine_writer = FileLog(quarantine).writer(
            filter_malformed_messages(messages)
        )
        writers[files.join(checkpoint, "quarantine")] = quarantine_writer
    activity = build_activity_rows(parse_valid_facts(messages, *ACTIVITY_FACTS))
    writers[files.join(checkpoint, "activity")] = activity_csv_writer(activity, output)
    run_streams(writers, every)


def tail_log(
    spark: SparkSession,
    log: Log,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Append to ``output`` each message added to the log after this consumer first started.

    Messages are selected by offset, so backdated ones are included. ``output`` is itself a log.
    """
    new_messages = log.stream_from(spark, "latest", checkpoint)
    run_streams({checkpoint: FileLog(output).writer(new_messages)}, every)


def read_line_outcomes(
    spark: SparkSession, log: Log, quarantine: str, *facts: str
) -> DataFrame:
    """Read all published and quarantined messages with their ``outcome`` and the given facts."""
    published = parse_facts(log.read(spark), *facts).withColumn(
        "outcome", lit("published")
    )
    quarantined = (
        FileLog(quarantine).read(spark).withColumn("outcome", lit("quarantined"))
    )
    return published.drop("readable").unionByName(quarantined, allowMissingColumns=True)


def publish_feed_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed to a new log, and return the outcome of each non-empty line."""
    work_dir = scratch_dir(spark, "published")
    log = FileLog(files.join(work_dir, "log"))
    quarantine = files.join(work_dir, "quarantine")
    feed = NumberedFeed(table_path(data_dir, "feed_lines"))
    publish_feed(spark, feed, log, quarantine, files.join(work_dir, "checkpoint"))

    fact_columns = ["rsvp_id", "event_id", "group_name"]
    return read_line_outcomes(spark, log, quarantine, *fact_columns).select(
        col("log_offset").alias("line_id"),
        "outcome",
        ingest_ms().alias("ingest_ms"),
        "value",
        *fact_columns,
    )


def stage_activity_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the log to activity CSV, and return the rows as read back from the files."""
    work_dir = scratch_dir(spark, "staged")
    output = files.join(work_dir, "activity")
    quarantine = files.join(work_dir, "quarantine")
    log = FileLog(table_path(data_dir, "rsvp_log"))
    stage_activity(spark, log, output, quarantine, files.join(work_dir, "checkpoint"))
    return read_activity_csv(spark, output).drop("ingest_date")
