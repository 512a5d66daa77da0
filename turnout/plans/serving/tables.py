"""The four serving tables. Each serves one access pattern and keeps the first RSVP per key.

Later renames, reschedules and topic changes are ignored. A table rejects an RSVP that lacks one of
its key fields; the other tables still accept it, and the rejection is recorded.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, unix_millis, when
from pyspark.sql.types import StructType

from turnout import schemas
from turnout.functions.clock import to_timestamp
from turnout.functions.text import is_non_empty, join_list
from turnout.operators.keyed import deduplicate_by_arrival, first_by_key, union_all
from turnout.plans.ingest.facts import parse_facts
from turnout.schemas import ARRIVAL_ORDER, LONG, POSITION_COLUMNS, STRING, struct_of
from turnout.session import run_concurrently
from turnout.sources import files
from turnout.sources.dataset import load
from turnout.sources.scratch import cached
from turnout.sources.tables import InsertOnlyTable

KEY_FACTS = ("country", "city", "group_id", "event_id")
DETAIL_FACTS = ("event_time_ms", "event_name", "group_name", "group_topics")
REJECTION_SCHEMA = struct_of(
    log_partition=LONG, log_offset=LONG, table_name=STRING, reason=STRING, value=STRING
)


@dataclass(frozen=True)
class TableSpec:
    """A serving table's name, schema, key columns and dataset name in a data directory."""

    name: str
    schema: StructType
    keys: tuple[str, ...]
    stored_as: str

    @property
    def is_set(self) -> bool:
        """Whether the table has only key columns."""
        return len(self.keys) == len(self.schema)

    def has_key(self) -> Column:
        """Return a predicate that is true when no key column is null or empty."""
        return reduce(and_, map(self._has, self.keys))

    def takes(self) -> Column:
        """Return a predicate that is true when the table accepts a candidate. Never null."""
        return col("readable") & self.has_key()

    def refusal(self) -> Column:
        """Return the rejection reason for a candidate, or null if it is accepted."""
        reason = when(~col("readable"), "unreadable")
        for key in self.keys:
            reason = reason.when(~self._has(key), f"missing_{key}")
        return reason

    def accepted(self, candidates: DataFrame) -> DataFrame:
        """Return the accepted candidates, with ``event_time`` as a timestamp."""
        valid_df = candidates.filter(self.takes())
        return valid_df.withColumn("event_time", to_timestamp(col("event_time_ms")))

    def first_rows(self, candidates: DataFrame) -> DataFrame:
        """Return the first accepted row per key, with arrival order unless the table is key-only."""
        valid_df = self.accepted(candidates).select(*self.schema.names, *ARRIVAL_ORDER)
        if self.is_set:
            return valid_df.select(*self.schema.names).distinct()
        return first_by_key(valid_df, self.keys)

    def _has(self, key: str) -> Column:
        not_null = col(key).isNotNull()
        return (
            not_null & is_non_empty(key)
            if self.schema[key].dataType == STRING
            else not_null
        )


CITIES_BY_COUNTRY = TableSpec(
    "cities_by_country", schemas.CITY_SCHEMA, ("country", "city"), "stored_cities"
)
EVENTS_BY_ID = TableSpec(
    "events_by_id", schemas.EVENT_SCHEMA, ("event_id",), "stored_events"
)
GROUPS_BY_CITY = TableSpec(
    "groups_by_city",
    schemas.CITY_GROUP_SCHEMA,
    ("city", "group_id"),
    "stored_city_groups",
)
EVENTS_BY_GROUP = TableSpec(
    "events_by_group",
    schemas.GROUP_EVENT_SCHEMA,
    ("group_id", "event_id"),
    "stored_group_events",
)
ALL_TABLES = (CITIES_BY_COUNTRY, EVENTS_BY_ID, GROUPS_BY_CITY, EVENTS_BY_GROUP)


def parse_message_candidates(messages: DataFrame) -> DataFrame:
    """Parse log messages into candidate rows, keeping the raw payload for rejection records."""
    return parse_facts(messages, *KEY_FACTS, *DETAIL_FACTS)


def build_archive_candidates(facts: DataFrame) -> DataFrame:
    """Convert archived facts to readable candidates. Rejections get a position but no payload."""
    return facts.withColumns({"readable": lit(True), "value": lit(None).cast(STRING)})


def get_rejections(
    candidates: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Return one row per candidate and table that rejects it, with the reason."""
    checks = [
        struct(lit(spec.name).alias("table_name"), spec.refusal().alias("reason"))
        for spec in specs
    ]
    exploded_df = candidates.filter(_is_rejected(specs)).select(
        "*", inline(array(*checks))
    )
    return exploded_df.filter(col("reason").isNotNull()).select(*REJECTION_SCHEMA.names)


def deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Deduplicate a batch or stream to about one row per event, in one pass shared by all tables.

    A table's first row for a key is also the first for its combination of all four key fields.
    Rejected candidates are kept per log position, and only they retain their raw payload.
    """
    is_rejected = _is_rejected(ALL_TABLES)
    projected_df = candidates.select(
        *ARRIVAL_ORDER,
        *KEY_FACTS,
        *DETAIL_FACTS,
        "readable",
        when(is_rejected, col("value")).alias("value"),
        when(is_rejected, struct(*POSITION_COLUMNS)).alias("refused_at"),
    )
    return deduplicate_by_arrival(
        projected_df, [*reversed(KEY_FACTS), "refused_at"]
    ).drop("refused_at")


def flatten_column(name: str, column: Column) -> Column:
    """Flatten a table column: the event time becomes epoch ms and the topics a single string."""
    if name == "event_time":
        return unix_millis(column).alias("event_time_ms")
    if name == "group_topics":
        return join_list(column).alias("topics")
    return column.alias(name)


def flatten_columns(df: DataFrame) -> DataFrame:
    """Apply ``flatten_column`` to every column of ``df``."""
    return df.select(*(flatten_column(name, col(name)) for name in df.columns))


def flatten_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Flatten and union the four tables, tagged by ``table_name``. Missing columns are null."""
    tagged_dfs = (
        flatten_columns(df).withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    return union_all(tagged_dfs).select(
        "table_name", *KEY_FACTS, "event_time_ms", "event_name", "group_name", "topics"
    )


def load_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the four tables from a data directory, keyed by serving table name."""
    return {spec.name: load(spark, data_dir, spec.stored_as) for spec in ALL_TABLES}


@dataclass(frozen=True)
class ServingStore:
    """Storage for the serving tables and their rejection records under one root directory."""

    spark: SparkSession
    root: str

    def table(self, spec: TableSpec) -> InsertOnlyTable:
        """Return the serving table for ``spec``."""
        return InsertOnlyTable(
            self.spark, files.join(self.root, spec.name), spec.schema, spec.keys
        )

    def refused(self) -> InsertOnlyTable:
        """Return the rejections table, which has one row per message and rejecting table."""
        keys = ("log_offset", "log_partition", "table_name")
        return InsertOnlyTable(
            self.spark, files.join(self.root, "refused"), REJECTION_SCHEMA, keys
        )

    def read(self) -> dict[str, DataFrame]:
        """Read the four tables, keyed by name."""
        return {spec.name: self.table(spec).read() for spec in ALL_TABLES}

    def adopt(self, tables: Mapping[str, DataFrame]) -> None:
        """Import the rows of four externally stored tables, dropping duplicates."""

        def import_table(spec: TableSpec) -> None:
            self.table(spec).insert_absent(tables[spec.name].distinct())

        run_concurrently(
            self.spark, [partial(import_table, spec) for spec in ALL_TABLES]
        )

    def insert(
        self, candidates: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES
    ) -> None:
        """Insert a batch into the tables and record the rejections.

        No stored row is read. The first RSVP for a key wins regardless of its batch, so batches
        may arrive in any order and be replayed, even after a failure between two table writes.
        """
        if len(specs) == 1:
            self._write(candidates, specs)
        else:
            self.insert_contenders(deduplicate_candidates(candidates), specs)

    def insert_contenders(
        self, df: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES
    ) -> None:
        """Like ``insert``, for rows already processed by ``deduplicate_candidates``."""
        with cached(df) as batch:
            if batch.count():
                self._write(batch, specs)

    def compact(self) -> list[str]:
        """Compact each table's commits into one and return the obsolete directories."""
        tables = [*map(self.table, ALL_TABLES), self.refused()]
        return [directory for table in tables for directory in table.compact()]

    def all_rows(self) -> DataFrame:
        """Return every row of the four tables as one flattened DataFrame."""
        return flatten_tables(self.read())

    def _write(self, candidates: DataFrame, specs: Sequence[TableSpec]) -> None:
        batches = [(self.table(spec), spec.first_rows(candidates)) for spec in specs]
        batches.append((self.refused(), get_rejections(candidates, specs).distinct()))
        run_concurrently(
            self.spark, [partial(table.commit, df) for table, df in batches]
        )


def _is_rejected(specs: Sequence[TableSpec]) -> Column:
    return ~reduce(and_, (spec.takes() for spec in specs))
