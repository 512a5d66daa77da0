"""Streaming deduplication jobs that detect new events and drop resent RSVPs.

``dropDuplicates`` would keep an arbitrary row within a batch. These jobs keep the first by arrival
order and never expire a key. If an earlier message appears in a later batch, it replaces the stored
row, so the result does not depend on micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from turnout.functions.clock import ingest_ms
from turnout.functions.text import is_non_empty
from turnout.operators.keyed import deduplicate_by_arrival, first_by_key
from turnout.plans.ingest.facts import parse_valid_facts
from turnout.plans.ingest.places import with_country_name
from turnout.schemas import LONG, MESSAGE_SCHEMA, POSITION_COLUMNS, STRING, struct_of
from turnout.sources import files
from turnout.sources.dataset import load, table_path
from turnout.sources.log import FileLog, Log
from turnout.sources.scratch import cached, scratch_dir
from turnout.sources.tables import InsertOnlyTable
from turnout.streaming.runner import foreach_batch_writer, keeping_state, run_streams

ANNOUNCEMENT_SCHEMA = struct_of(
    event_id=STRING,
    first_seen_ms=LONG,
    event_name=STRING,
    group_id=LONG,
    city=STRING,
    country=STRING,
    country_name=STRING,
)

# A message without an rsvp_id or mtime cannot be identified as a duplicate, so its key includes its
# log position. With mtime first in the key, a batch is only compared with the time range it spans.
CLEAN_MESSAGE_SCHEMA = struct_of(
    MESSAGE_SCHEMA, mtime=LONG, rsvp_id=LONG, response=STRING, only_at=STRING
)
_DEDUP_KEY = ("mtime", "rsvp_id", "response", "only_at")


def announcements(spark: SparkSession, path: str) -> InsertOnlyTable:
    """Return the table of announced events."""
    return InsertOnlyTable(spark, path, ANNOUNCEMENT_SCHEMA, ("event_id",))


def announce_new_events(
    log: Log,
    known_events: DataFrame,
    countries: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Announce each event not in ``known_events`` once, with the details of its first RSVP.

    ``known_events`` is read only on the first run, to seed the deduplication state.
    """
    spark = known_events.sparkSession

    def write_announcements(first_rsvps: DataFrame) -> None:
        with cached(first_rsvps.hint("rebalance")) as batch:
            if batch.count():
                enriched = with_country_name(
                    batch.withColumn("first_seen_ms", ingest_ms()), countries
                )
                announcements(batch.sparkSession, output).commit(enriched)

    rsvps = parse_valid_facts(
        log.stream(spark), "event_id", "event_name", "group_id", "city", "country"
    )
    # A known event has a null arrival order, so it sorts before all of its RSVPs.
    known_ids = _stream_snapshot(
        known_events.select("event_id"), files.join(checkpoint, "known_events")
    )
    all_events = (
        rsvps.drop("value")
        .unionByName(known_ids, allowMissingColumns=True)
        .filter(is_non_empty("event_id"))
    )
    new_events = deduplicate_by_arrival(all_events, ["event_id"]).filter(
        col("ingest_ts").isNotNull()
    )
    with keeping_state(spark):
        run_streams(
            {checkpoint: foreach_batch_writer(new_events, write_announcements)}, every
        )


def clean_log(spark: SparkSession, path: str) -> InsertOnlyTable:
    """Return the deduplicated log table, which holds the original messages and their keys."""
    return InsertOnlyTable(spark, path, CLEAN_MESSAGE_SCHEMA, _DEDUP_KEY)


def open_clean_log(spark: SparkSession, path: str) -> FileLog:
    """Open the deduplicated log as a source for downstream jobs.

    A consumer sees a batch twice if the deduplication job is interrupted while committing it. It
    also sees a resent message if that was processed in an earlier batch than the original.
    """
    return FileLog(clean_log(spark, path).changes_pattern())


def deduplicate_messages(
    spark: SparkSession,
    log: Log,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Deduplicate valid messages by rsvp_id, mtime and response, keeping the earliest."""

    def deduplicate_batch(batch: DataFrame) -> None:
        clean_log(batch.sparkSession, output).insert_absent(
            first_by_key(batch, _DEDUP_KEY)
        )

    rsvps = parse_valid_facts(log.stream(spark), "rsvp_id", "mtime", "response")
    has_null_key = col("rsvp_id").isNull() | col("mtime").isNull()
    keyed = rsvps.withColumn(
        "only_at", when(has_null_key, concat_ws(":", *POSITION_COLUMNS))
    )
    run_streams({checkpoint: foreach_batch_writer(keyed, deduplicate_batch)}, every)


def stream_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one announcement per event in the log that is not in the stored events table."""
    work_dir = scratch_dir(spark, "announced")
    output = files.join(work_dir, "table")
    announce_new_events(
        FileLog(table_path(data_dir, "rsvp_log")),
        load(spark, data_dir, "stored_events"),
        load(spark, data_dir, "country_names"),
        output,
        files.join(work_dir, "checkpoint"),
    )
    return announcements(spark, output).read()


def stream_drop_resent_rsvps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's messages with resent duplicates removed. Changed responses are kept."""
    work_dir = scratch_dir(spark, "cleaned")
    output = files.join(work_dir, "log")
    log = FileLog(table_path(data_dir, "rsvp_log"))
    deduplicate_messages(spark, log, output, files.join(work_dir, "checkpoint"))
    deduplicated = clean_log(spark, output).read()
    return deduplicated.select(
        *POSITION_COLUMNS,
        ingest_ms().alias("ingest_ms"),
        "rsvp_id",
        "mtime",
        "response"
    )


def _stream_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Snapshot ``df`` to ``path`` on first use, and stream the snapshot as the first batch."""
    spark = df.sparkSession
    if not files.is_complete(spark, path):
        files.with_success_marker(df.write).mode("overwrite").parquet(path)
    return files.stream(
        spark, spark.readStream.format("parquet").schema(df.schema), path
    )
