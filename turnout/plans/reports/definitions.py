"""Definitions of the three reports, shared by single runs, rolling runs, streams and documents.

A report explodes activity rows into *mentions* (key-item pairs), counts them, and aggregates the
counts into one value per key, its *figure*. Reports count RSVP rows rather than events, and ignore
rows without topics.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    create_map,
    explode,
    forall,
    get,
    lit,
    map_entries,
    map_keys,
    map_values,
    schema_of_variant,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, VariantType

from turnout.functions.text import (
    empty_to_null,
    is_non_empty,
    join_list,
    list_length,
    split_topics,
)
from turnout.schemas import LONG, STRING


class Report(ABC):
    """Base report definition: output folder, default window length, key column and JSON value type."""

    folder: str
    hours: int
    key: str
    figure_type: DataType

    # Whether ``figures`` requires mentions to be pre-aggregated to a single count per item.
    needs_totals = True

    def counts_row(self) -> Column:
        """Return the predicate that selects the activity rows included in the report."""
        return is_non_empty("topics")

    @abstractmethod
    def items(self) -> Column:
        """Return the array of items mentioned by an included row."""

    @abstractmethod
    def figure(self) -> Column:
        """Return the aggregate expression over a key's ``item`` and ``n`` columns."""

    @abstractmethod
    def columns(self, figure: Column) -> list[Column]:
        """Flatten a figure into result columns."""

    @abstractmethod
    def unfold(self, figure: Column) -> Column:
        """Convert a figure to an ``(item, n)`` array, or null if it is invalid for this report."""

    def mentions(self, activity: DataFrame) -> DataFrame:
        """Explode activity into one row of ``ingest_ms``, ``entry_key`` and ``item`` per mention."""
        return activity.filter(self.counts_row() & col("ingest_ms").isNotNull()).select(
            "ingest_ms",
            empty_to_null(self.key).alias("entry_key"),
            explode(self.items()).alias("item"),
        )

    def figures(self, counts: DataFrame, *group_cols: str) -> DataFrame:
        """Aggregate counts into one ``figure`` per ``entry_key`` and ``group_cols``."""
        return counts.groupBy(*group_cols, "entry_key").agg(
            self.figure().alias("figure")
        )

    def result(self, counts: DataFrame, *group_cols: str) -> DataFrame:
        """Return the report as a flat table with one row per key and ``group_cols``."""
        return self.figures(counts, *group_cols).select(
            *group_cols, col("entry_key").alias(self.key), *self.columns(col("figure"))
        )


class ActivityByCountry(Report):
    """The number of RSVP rows per country."""

    folder = "query1"
    hours = 6
    key = "country"
    figure_type = LONG

    def items(self) -> Column:
        return array(lit(None).cast(STRING))

    def figure(self) -> Column:
        return F.sum("n")

    def figures(self, counts: DataFrame, *group_cols: str) -> DataFrame:
        # Each key already has a single count, so skip the second aggregation to avoid a shuffle.
        return counts.select(*group_cols, "entry_key", col("n").alias("figure"))

    def columns(self, figure: Column) -> list[Column]:
        return [figure.alias("n")]

    def unfold(self, figure: Column) -> Column:
        return when(figure.isNotNull(), array(_item_count_struct(lit(None), figure)))


class UsGroupsByState(Report):
    """Active groups per US state code, deduplicated by group name."""

    folder = "query2"
    hours = 3
    key = "state"
    # Parse as variants, since a string type would coerce non-string JSON values into names.
    figure_type = ArrayType(VariantType())
    needs_totals = False

    def counts_row(self) -> Column:
        return (
            is_non_empty("topics")
            & (col("country") == "us")
            & is_non_empty("group_name")
        )

    def items(self) -> Column:
        return array("group_name")

    def figure(self) -> Column:
        # Counting already deduplicated the items, so a task collects little more than the result.
        return sort_array(collect_set("item"))

    def columns(self, figure: Column) -> list[Column]:
        return [
            list_length(figure).alias("group_count"),
            join_list(figure).alias("group_names"),
        ]

    def unfold(self, figure: Column) -> Column:
        is_valid = forall(figure, lambda name: schema_of_variant(name) == "STRING")
        return when(
            is_valid,
            transform(figure, lambda name: _item_count_struct(name, lit(None))),
        )


class TopTopicByCountry(Report):
    """The most mentioned topic per country. Ties are broken by name, descending by code point."""

    folder = "query3"
    hours = 6
    key = "country"
    figure_type = MapType(STRING, LONG)

    def items(self) -> Column:
        return split_topics("topics")

    def figure(self) -> Column:
        top_topic = F.max(struct("n", "item"))
        return create_map(top_topic["item"], top_topic["n"])

    def columns(self, figure: Column) -> list[Column]:
        return [map_keys(figure)[0].alias("topic"), map_values(figure)[0].alias("n")]

    def unfold(self, figure: Column) -> Column:
        top_topic = get(map_entries(figure), 0)
        is_valid = (size(figure) == 1) & top_topic["value"].isNotNull()
        return when(
            is_valid, array(_item_count_struct(top_topic["key"], top_topic["value"]))
        )


ACTIVITY_REPORT = ActivityByCountry()
US_GROUPS_REPORT = UsGroupsByState()
TOP_TOPIC_REPORT = TopTopicByCountry()
ALL_REPORTS = (ACTIVITY_REPORT, US_GROUPS_REPORT, TOP_TOPIC_REPORT)
REPORTS = {report.folder: report for report in ALL_REPORTS}


def count_mentions(mentions: DataFrame, *group_cols: str) -> DataFrame:
    """Count mentions as ``n`` per ``entry_key``, ``item`` and ``group_cols``."""
    return mentions.groupBy(*group_cols, "entry_key", "item").agg(count("*").alias("n"))


def _item_count_struct(item: Column, n: Column) -> Column:
    return struct(item.cast(STRING).alias("item"), n.cast(LONG).alias("n"))
