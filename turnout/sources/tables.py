"""Keyed Parquet tables with atomic commits.

Each commit writes its own versioned directory, which becomes visible once Spark marks it complete:
``changes-<version>`` holds an incremental commit, and ``folded-<first>-<version>`` holds a
compacted range of versions. An interrupted job therefore leaves the table unchanged, and files are
never modified while being read. A table supports one writer at a time.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, struct
from pyspark.sql.types import StructType

from turnout.operators.keyed import (
    first_by_key,
    last_by_key,
    filter_by_batch_keys,
    null_safe_join,
)
from turnout.schemas import ARRIVAL_ORDER, MESSAGE_SCHEMA
from turnout.session import is_broadcastable
from turnout.sources import files
from turnout.sources.scratch import cached

# Tiered compaction fan-in: this many commits at one level are merged into one at the next. Readers
# open only a few directories per level, and each row is rewritten once per level.
FOLD = 8

_VERSION_DIR_PATTERN = re.compile(r"(?:changes|folded-(\d+))-(\d+)")


class _Commit(NamedTuple):
    first: int
    version: int


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. Key comparisons are null-safe."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return next(
            (commit.version for commit in filter(self._is_complete, self._writes())), 0
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of ``version``."""
        return self._resolve(self._live(version)).select(*self.schema.names)

    def changes_since(self, version: int) -> DataFrame:
        """Return the rows committed after ``version``."""
        return self._resolve(self._live(after=version)).select(*self.schema.names)

    def changes_pattern(self) -> str:
        """Return a glob pattern for streaming every row as it is committed."""
        return files.join(self.path, "changes-*")

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df``, which must have unique keys, as ``version`` (by default the next one).

        Tables that must stay consistent share version numbers. The job takes the version from the
        table it writes last, so a retry overwrites the other commits instead of duplicating them.
        """
        version = self.version() + 1 if version is None else version
        previous, span = version - 1, 1
        while previous and previous % (span * FOLD) == 0:
            span *= FOLD
        if span > 1:
            self._fold(
                [
                    commit
                    for commit in self._live(previous)
                    if commit.first > previous - span
                ]
            )
        self._store(df, _Commit(version, version))

    def compact(self, version: int | None = None) -> list[str]:
        """Compact all commits up to ``version`` into one, with each key in a single file.

        Returns the directories made obsolete by compaction. They are not deleted, since an active
        reader may still be using them.
        """
        self._fold(self._live(version))
        return [
            self._folder(commit)
            for compacted in self._live(version)
            for commit in sorted(self._writes())
            if commit.version <= compacted.version and commit != compacted
        ]

    @property
    def _stored_schema(self) -> StructType:
        return self.schema

    def _resolve(self, commits: list[_Commit]) -> DataFrame:
        return self._scan(commits)

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return self._conformed(self.spark.range(1).select()).filter(lit(False))
        return self.spark.read.schema(self._stored_schema).parquet(
            *map(self._folder, commits)
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        columns, schema = df.columns, self._stored_schema
        missing = {
            f.name: lit(None).cast(f.dataType) for f in schema if f.name not in columns
        }
        return df.withColumns(missing).select(*schema.names)

    def _store(self, df: DataFrame, commit: _Commit) -> None:
        # Range-partition and sort by key so that a lookup reads one page of one file.
        df = self._conformed(df)
        partitioned = df if is_broadcastable(df) else df.repartitionByRange(*self.keys)
        writer = files.with_success_marker(
            partitioned.sortWithinPartitions(*self.keys).write
        )
        writer.mode("overwrite").parquet(self._folder(commit))

    def _fold(self, commits: list[_Commit]) -> None:
        if len(commits) > 1:
            df = self._resolve(commits).repartitionByRange(*self.keys)
            self._store(df, _Commit(commits[0].first, commits[-1].version))

    def _writes(self) -> list[_Commit]:
        """List all commits, even incomplete ones, by latest version and then by widest range."""
        matches = filter(
            None,
            map(
                _VERSION_DIR_PATTERN.fullmatch,
                files.list_directory(self.spark, self.path),
            ),
        )
        commits = (
            _Commit(int(match[1] or match[2]), int(match[2])) for match in matches
        )
        return sorted(commits, key=lambda commit: (-commit.version, commit.first))

    def _live(self, version: int | None = None, after: int = 0) -> list[_Commit]:
        """Return the fewest complete commits that cover the range ``(after, version]``."""
        live = []
        for commit in self._writes():
            in_range = commit.first > after and (
                version is None or commit.version <= version
            )
            if in_range and self._is_complete(commit):
                live.insert(0, commit)
                version = commit.first - 1
        return live

    def _is_complete(self, commit: _Commit) -> bool:
        return files.is_complete(self.spark, self._folder(commit))

    def _folder(self, commit: _Commit) -> str:
        prefix = (
            "changes"
            if commit.first == commit.version
            else f"folded-{commit.first:010d}"
        )
        return files.join(self.path, f"{prefix}-{commit.version:010d}")


class InsertOnlyTable(KeyedTable):
    """A table that returns the earliest row for each key, making replays idempotent.

    Rows are stored with their arrival order and deduplicated across commits on read. A commit
    therefore does not need to read the table, and batches may arrive in any order. A row stored
    without an arrival order is never replaced.
    """

    def insert_absent(self, df: DataFrame) -> None:
        """Commit only the rows selected by ``absent``, so downstream consumers see only those."""
        if not self.version():
            self.commit(df, 1)
            return
        with cached(df):
            self.commit(self.absent(df).hint("rebalance"))

    def absent(self, batch: DataFrame) -> DataFrame:
        """Return rows of a materialized batch that have a new key or precede the stored row."""
        stored = filter_by_batch_keys(self._scan(self._live()), batch, self.keys)
        order = struct(*ARRIVAL_ORDER)
        is_duplicate = (
            col("_order") <= order if "ingest_ts" in batch.columns else lit(True)
        )
        existing_keys = stored.select(*self.keys, order.alias("_order"))
        return null_safe_join(
            batch, existing_keys, self.keys, "left_anti", is_duplicate
        )

    @property
    def _stored_schema(self) -> StructType:
        order_fields = [
            MESSAGE_SCHEMA[name]
            for name in ARRIVAL_ORDER
            if name not in self.schema.names
        ]
        return StructType([*self.schema, *order_fields])

    def _resolve(self, commits: list[_Commit]) -> DataFrame:
        if len(commits) <= 1:
            return self._scan(commits)
        versioned = self._scan(commits).withColumn("_version", _commit_version())
        return first_by_key(versioned, self.keys, [*ARRIVAL_ORDER, "_version"]).drop(
            "_version"
        )


class UpsertTable(KeyedTable):
    """A table with last-write-wins semantics per key. Each commit holds only the changed rows."""

    def read_matching(self, batch: DataFrame, version: int | None = None) -> DataFrame:
        """Read the rows whose key is in ``batch``, without comparing or sorting any other rows."""
        return self._resolve(self._live(version), batch)

    def _resolve(
        self, commits: list[_Commit], batch: DataFrame | None = None
    ) -> DataFrame:
        def filter_to_batch(df: DataFrame) -> DataFrame:
            return (
                df
                if batch is None or not commits
                else filter_by_batch_keys(df, batch, self.keys)
            )

        base = filter_to_batch(self._scan(commits[:1]))
        if len(commits) <= 1:
            return base
        updates = self._scan(commits[1:])
        if len(commits) > 2:
            versioned = filter_to_batch(
                updates.withColumn("_version", _commit_version())
            )
            latest = last_by_key(versioned, self.keys, ["_version"]).drop("_version")
        else:
            latest = filter_to_batch(updates)
        # As long as the updates are small, the base table is not shuffled.
        unchanged = null_safe_join(
            base, updates.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged.unionByName(latest)


def _commit_version() -> Column:
    return regexp_extract("_metadata.file_path", r"-(\d+)/[^/]+$", 1).cast("long")
