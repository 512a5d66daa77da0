"""Helpers for starting streaming queries and awaiting their termination.

Every job takes a trigger interval, ``every``. Without it, the job processes the available data and
exits, which suits scheduled runs. With an interval such as ``"1 minute"``, it keeps running.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from turnout.session import (
    SHUFFLE_PARTITIONS_CONF,
    is_local_mode,
    setting,
    get_shuffle_partitions,
)

logger = logging.getLogger(__name__)

# Without this, a cached batch keeps all its shuffle partitions, so a small batch produces many tiny
# files. Each query has its own copy of the session, so the caller's session is not affected.
_COALESCE_CACHED_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# A stateful query disables AQE in its session, although only its own plan needs fixed partitions.
_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_streams(
    writers: Mapping[str, DataStreamWriter], every: str | None = None
) -> None:
    """Run ``writers``, keyed by checkpoint path, as concurrent streaming queries.

    If one fails, the others are stopped and its error is raised.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    active_queries: dict[str, StreamingQuery] = {}
    last_logged = dict.fromkeys(writers, -1)
    try:
        for checkpoint, writer in writers.items():
            active_queries[checkpoint] = writer.trigger(**trigger).start(
                checkpointLocation=checkpoint
            )
        while active_queries:
            for checkpoint, query in list(active_queries.items()):
                if query.awaitTermination(1):
                    del active_queries[checkpoint]
                if logger.isEnabledFor(logging.INFO):
                    last_logged[checkpoint] = _log_progress(
                        checkpoint, query, last_logged[checkpoint]
                    )
    finally:
        for query in active_queries.values():
            query.stop()


@contextmanager
def keeping_state(spark: SparkSession) -> Iterator[None]:
    """Configure the stateful queries started in this block. Their checkpoints pin these settings.

    On a cluster, the state store defaults to RocksDB because state may outgrow memory. A provider
    set on the session takes precedence.
    """
    keep_provider = is_local_mode(spark) or spark.conf.get(
        _STATE_STORE_PROVIDER_CONF, None
    )
    with (
        setting(spark, SHUFFLE_PARTITIONS_CONF, str(get_shuffle_partitions(spark))),
        (
            nullcontext()
            if keep_provider
            else setting(spark, _STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER)
        ),
    ):
        yield


def parquet_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends each row to a Parquet directory exactly once."""
    return df.writeStream.format("parquet").option("path", path)


def foreach_batch_writer(
    df: DataFrame, handler: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` per micro-batch. A restart may replay the last one."""
    aqe_enabled = df.sparkSession.conf.get(_AQE_ENABLED_CONF)

    def handle_batch(batch: DataFrame, _: int) -> None:
        batch.sparkSession.conf.set(_COALESCE_CACHED_CONF, "true")
        with setting(batch.sparkSession, _AQE_ENABLED_CONF, aqe_enabled):
            handler(batch)

    return df.writeStream.outputMode("update").foreachBatch(handle_batch)


def _log_progress(checkpoint: str, query: StreamingQuery, last_batch_id: int) -> int:
    """Log the non-empty batches after ``last_batch_id``, and return the last logged batch ID."""
    for progress in query.recentProgress:
        if progress.batchId > last_batch_id and progress.numInputRows:
            last_batch_id = progress.batchId
            logger.info(
                "%s: batch %d read %d rows in %d ms, %d dropped as too late",
                checkpoint,
                progress.batchId,
                progress.numInputRows,
                progress.batchDuration,
                sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                ),
            )
    return last_batch_id
