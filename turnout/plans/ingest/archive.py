"""Convert between the JSON message log and the archive of typed records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json

from turnout.functions.clock import ingest_ms
from turnout.functions.json_text import is_json_object, with_json_object
from turnout.functions.text import list_length
from turnout.plans.ingest.facts import flatten, load_archive, parse_facts
from turnout.schemas import (
    ARCHIVE_SCHEMA,
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    RECORD_SCHEMA,
)
from turnout.session import is_broadcastable, run_concurrently
from turnout.sources import files
from turnout.sources.dataset import load, table_path
from turnout.sources.log import FileLog, Log
from turnout.sources.scratch import materialize, scratch_dir


def decode(messages: DataFrame) -> DataFrame:
    """Parse messages into nested records with their log position, dropping malformed ones."""
    parsed = with_json_object(messages, "record", col("value"), RECORD_SCHEMA)
    return parsed.filter(col("record").isNotNull()).select(*ARRIVAL_ORDER, "record.*")


def encode(records: DataFrame) -> DataFrame:
    """Serialize each nested record to a JSON message that round-trips through ``decode``."""
    return records.select(
        *ARRIVAL_ORDER, to_json(struct(*RECORD_SCHEMA.names)).alias("value")
    )


def filter_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return messages that are not a single valid JSON object, including null and empty ones."""
    return messages.filter(~is_json_object(col("value")))


def archive_messages(
    messages: DataFrame, archive_path: str, quarantine_path: str
) -> None:
    """Write valid messages as typed records and quarantine malformed ones with their raw text."""
    records = (
        decode(messages)
        .withColumnRenamed("group", "host_group")
        .select(*ARCHIVE_SCHEMA.names)
    )
    run_concurrently(
        messages.sparkSession,
        [
            lambda: records.write.parquet(archive_path),
            lambda: filter_malformed_messages(messages).write.parquet(quarantine_path),
        ],
    )


def replay(records: DataFrame, log: Log) -> None:
    """Publish archived records to a new log, deduplicated by log position.

    If the duplicate positions are few enough to broadcast, all other records skip the shuffle and
    keep their archive order. Otherwise a single shuffle by time both orders and deduplicates them.
    """
    position_counts = records.groupBy(*POSITION_COLUMNS).count()
    duplicate_keys = materialize(
        position_counts.filter(col("count") > 1).drop("count"), "copied-positions"
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*ARRIVAL_ORDER).orderBy("log_offset")
        )
        return (
            df.repartitionByRange(*ARRIVAL_ORDER)
            .withColumn("copy", row_number)
            .filter("copy = 1")
        )

    if is_broadcastable(duplicate_keys):
        unique, duplicates = (
            records.join(duplicate_keys, list(POSITION_COLUMNS), how)
            for how in ("anti", "semi")
        )
        log.publish(encode(unique).union(encode(deduplicate(duplicates))))
    else:
        log.publish(encode(deduplicate(records)))


def decode_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the whole log into a typed archive, then read back and return its main fields."""
    work_dir = scratch_dir(spark, "decoded")
    messages = load(spark, data_dir, "rsvp_log")
    archive_messages(
        messages, table_path(work_dir, "rsvps"), files.join(work_dir, "quarantine")
    )
    return flatten(load_archive(spark, work_dir)).select(
        *POSITION_COLUMNS,
        ingest_ms().alias("ingest_ms"),
        "rsvp_id",
        "mtime",
        "visibility",
        "response",
        "guests",
        "member_id",
        "member_name",
        "venue_id",
        "venue_lon",
        "venue_lat",
        "event_id",
        "event_time_ms",
        "group_id",
        "group_name",
        col("state").alias("group_state"),
        list_length("group_topics").alias("topic_count"),
    )


def replay_archive_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a new log for reprocessing and return the published messages."""
    log = FileLog(scratch_dir(spark, "replayed-log"))
    replay(load_archive(spark, data_dir), log)
    fact_cols = [
        "rsvp_id",
        "event_id",
        "event_name",
        "group_id",
        "group_name",
        "venue_lat",
    ]
    return parse_facts(log.read(spark), *fact_cols, "group_topics").select(
        *POSITION_COLUMNS,
        ingest_ms().alias("ingest_ms"),
        "value",
        *fact_cols,
        list_length("group_topics").alias("topic_count"),
    )
