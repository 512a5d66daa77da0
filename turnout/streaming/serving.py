"""Incrementally update the serving tables from the log.

Spark's state store tracks the keys already seen, so a batch writes only new rows and reads no
table. The tables keep the earliest arrival for each key, which makes batch retries and full replays
idempotent, and lets a backlog be processed incrementally regardless of file order.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from turnout.defaults import LOADER_START
from turnout.plans.serving.tables import (
    ServingStore,
    deduplicate_candidates,
    load_stored_tables,
    parse_message_candidates,
)
from turnout.sources import files
from turnout.sources.dataset import table_path
from turnout.sources.log import FileLog, Log, StartPosition
from turnout.sources.scratch import scratch_dir
from turnout.streaming.runner import foreach_batch_writer, keeping_state, run_streams


def maintain_serving_tables(
    spark: SparkSession,
    log: Log,
    root: str,
    checkpoint: str,
    start: StartPosition = "earliest",
    every: str | None = None,
) -> None:
    """Insert each message into every table under ``root`` that does not yet contain its key."""

    def insert_batch(batch: DataFrame) -> None:
        ServingStore(batch.sparkSession, root).insert_contenders(batch)

    candidates = deduplicate_candidates(
        parse_message_candidates(log.stream_from(spark, start, checkpoint))
    )
    with keeping_state(spark):
        run_streams({checkpoint: foreach_batch_writer(candidates, insert_batch)}, every)


def load_serving_tables(
    spark: SparkSession, data_dir: str, start: datetime = LOADER_START
) -> DataFrame:
    """Load the stored tables, then apply the log from the latest message as of ``start``."""
    store = ServingStore(spark, scratch_dir(spark, "serving"))
    store.adopt(load_stored_tables(spark, data_dir))
    return _stream_log_to_store(store, data_dir, start)


def rebuild_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all four tables from the start of the log, with the same result as a batch build."""
    return _stream_log_to_store(
        ServingStore(spark, scratch_dir(spark, "serving")), data_dir, "earliest"
    )


def _stream_log_to_store(
    store: ServingStore, data_dir: str, start: StartPosition
) -> DataFrame:
    log = FileLog(table_path(data_dir, "rsvp_log"))
    checkpoint = files.join(store.root, "checkpoint")
    maintain_serving_tables(store.spark, log, store.root, checkpoint, start)
    return store.all_rows()
