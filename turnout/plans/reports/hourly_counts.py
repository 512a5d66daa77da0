"""Hourly message counts per country, updated incrementally from the log."""

from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count_if

from turnout.functions.clock import HOUR_MS, floor_to, ingest_ms
from turnout.functions.text import empty_to_null
from turnout.plans.ingest.facts import parse_facts
from turnout.schemas import LONG, STRING, struct_of
from turnout.sources import files
from turnout.sources.dataset import load
from turnout.sources.log import (
    OFFSETS_SCHEMA,
    FileLog,
    Log,
    filter_after_offsets,
    get_last_offsets,
)
from turnout.sources.scratch import materialize, scratch_dir
from turnout.sources.tables import UpsertTable
from turnout.streaming.runner import foreach_batch_writer, run_streams

_COUNTS_SCHEMA = struct_of(hour_ms=LONG, country=STRING, n=LONG, with_topics=LONG)
_COUNT_KEY = ("hour_ms", "country")


@dataclass(frozen=True)
class HourlyCounts:
    """Hourly counts and the last processed offset for each log partition.

    Each run commits its counts and then its offsets under the same version. If a run fails between
    the two commits, its counts are not visible to readers and the next run overwrites them.
    """

    spark: SparkSession
    root: str

    @property
    def counts(self) -> UpsertTable:
        return UpsertTable(
            self.spark, files.join(self.root, "counts"), _COUNTS_SCHEMA, _COUNT_KEY
        )

    @property
    def offsets(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            files.join(self.root, "offsets"),
            OFFSETS_SCHEMA,
            ["log_partition"],
        )

    def read(self) -> DataFrame:
        """Read the counts as of the last completed run."""
        return self.counts.read(self.offsets.version())

    def compact(self) -> list[str]:
        """Compact the completed runs and return the obsolete directories."""
        version = self.offsets.version()
        return self.counts.compact(version) + self.offsets.compact(version)

    def refresh(self, messages: DataFrame) -> None:
        """Update the counts with the messages after the committed offsets.

        Only the affected hours and countries are upserted, however late the data is. Counts and
        offsets come from a single scan, so they stay consistent under concurrent log appends.
        """
        version = self.offsets.version()
        committed_offsets = self.offsets.read(version)
        batch_counts = materialize(
            _aggregate_hourly_counts(filter_after_offsets(messages, committed_offsets)),
            "hourly-tallies",
        )

        increments = batch_counts.filter(col("n") > 0).select(*_COUNTS_SCHEMA.names)
        combined = increments.unionByName(
            self.counts.read_matching(increments, version)
        )
        totals = combined.groupBy(*_COUNT_KEY).agg(
            F.sum("n").alias("n"), F.sum("with_topics").alias("with_topics")
        )
        self.counts.commit(totals, version + 1)
        self.offsets.commit(get_last_offsets(batch_counts), version + 1)

    def follow(self, log: Log, trigger_interval: str | None = None) -> None:
        """Stream the messages added since the last call, without rereading files or offsets."""

        def process_batch(messages: DataFrame) -> None:
            HourlyCounts(messages.sparkSession, self.root).refresh(messages)

        # Offsets must be processed in ascending order, so read all pending files in one batch.
        if isinstance(log, FileLog):
            log = replace(log, files_per_batch=None, bytes_per_batch=None)
        writer = foreach_batch_writer(log.stream(self.spark), process_batch)
        run_streams({files.join(self.root, "checkpoint"): writer}, trigger_interval)

    def catch_up(self, messages: DataFrame, runs: int) -> None:
        """Process the log in ``runs`` batches, committing each so progress survives a failure.

        Each batch uses the same offset range for all partitions to allow predicate pushdown.
        """
        offset = col("log_offset")
        min_offset, max_offset = messages.agg(F.min(offset), F.max(offset)).first()
        if min_offset is None:
            return
        boundaries = (
            min_offset + (max_offset + 1 - min_offset) * run // runs
            for run in range(runs + 1)
        )
        for start, end in pairwise(boundaries):
            self.refresh(messages.filter(offset.between(start, end - 1)))


def refresh_hourly_counts(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """Load the log into a new hourly counts table in ``runs`` batches and return its rows."""
    table = HourlyCounts(spark, scratch_dir(spark, "hourly-counts"))
    table.catch_up(load(spark, data_dir, "rsvp_log"), runs)
    return table.read()


def _aggregate_hourly_counts(messages: DataFrame) -> DataFrame:
    """Count messages by log partition, hour and country. Malformed ones only advance the offset."""
    has_topics = array_join("group_topics", "") != ""
    return (
        parse_facts(messages, "country", "group_topics")
        .groupBy(
            "log_partition",
            floor_to(ingest_ms(), HOUR_MS).alias("hour_ms"),
            empty_to_null("country").alias("country"),
        )
        .agg(
            count_if("readable").alias("n"),
            count_if(has_topics).alias("with_topics"),
            F.max("log_offset").alias("log_offset"),
        )
    )
