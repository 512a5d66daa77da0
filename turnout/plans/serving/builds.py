"""Batch jobs that build and maintain the serving tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from turnout.functions.clock import DAY_MS, floor_to, ingest_ms
from turnout.operators.keyed import first_by_key, last_by_key
from turnout.plans.ingest.facts import load_facts, parse_facts
from turnout.plans.serving.tables import (
    CITIES_BY_COUNTRY,
    EVENTS_BY_GROUP,
    EVENTS_BY_ID,
    GROUPS_BY_CITY,
    KEY_FACTS,
    ServingStore,
    TableSpec,
    build_archive_candidates,
    flatten_column,
    flatten_columns,
    get_rejections,
)
from turnout.schemas import RSVP_ORDER, ARRIVAL_ORDER, EVENT_SCHEMA, STRING, struct_of
from turnout.session import run_concurrently
from turnout.sources.dataset import load
from turnout.sources.scratch import cached, materialize, scratch_dir
from turnout.sources.tables import UpsertTable


def merge_by_day(store: ServingStore, spec: TableSpec, candidates: DataFrame) -> None:
    """Merge RSVPs into a table one UTC day at a time, oldest first, inserting only new keys.

    Each day is committed separately, so an interrupted backfill keeps its completed days. The
    input and target table are scanned once to find the first row for each new key, rather than
    once per day.
    """
    accepted = spec.accepted(candidates).select(
        floor_to(ingest_ms(), DAY_MS).alias("day_ms"),
        *spec.schema.names,
        *ARRIVAL_ORDER
    )

    def merge_days() -> None:
        table = store.table(spec)
        with cached(
            first_by_key(accepted, spec.keys).drop(*ARRIVAL_ORDER)
        ) as deduplicated:
            new_rows = table.absent(deduplicated).hint("rebalance", "day_ms")
            daily_rows = materialize(new_rows, "daily-firsts", partition_by=["day_ms"])
        # Only the distinct days are collected to the driver.
        for (day_ms,) in sorted(daily_rows.select("day_ms").distinct().collect()):
            table.commit(daily_rows.filter(col("day_ms") == day_ms))

    def write_rejections() -> None:
        store.refused().commit(get_rejections(candidates, [spec]).distinct())

    run_concurrently(store.spark, [merge_days, write_rejections])


def open_latest_events_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open an events table for upserts. ``action`` records the outcome of each row's last write."""
    schema = struct_of(struct_of(event_id=STRING, action=STRING), EVENT_SCHEMA[1:])
    return UpsertTable(spark, path, schema, EVENTS_BY_ID.keys)


def upsert_events(table: UpsertTable, facts: DataFrame) -> None:
    """Upsert each event's details from its latest RSVP, writing only new or changed rows.

    A row is marked as updated only if its flattened values also differ.
    """
    accepted = EVENTS_BY_ID.accepted(build_archive_candidates(facts))
    latest = last_by_key(
        accepted.select(*EVENT_SCHEMA.names, *RSVP_ORDER), ["event_id"], RSVP_ORDER
    )
    detail_cols = EVENT_SCHEMA.names[1:]
    existing = table.read().select("event_id", struct(*detail_cols).alias("stored"))
    before = col("stored")
    after = struct(*detail_cols)

    def flatten_details(row: Column) -> Column:
        return struct(*(flatten_column(name, row[name]) for name in detail_cols))

    action = (
        when(before.isNull(), "inserted")
        .when(flatten_details(before) == flatten_details(after), "unchanged")
        .otherwise("updated")
    )
    changed_rows = latest.join(existing, "event_id", "left").filter(
        ~before.eqNullSafe(after)
    )
    table.commit(changed_rows.withColumn("action", action))


def build_cities_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of countries and their cities from the whole archive."""
    return _build_serving_table(spark, data_dir, CITIES_BY_COUNTRY)


def build_events_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of first-seen details per event from the whole archive."""
    return _build_serving_table(spark, data_dir, EVENTS_BY_ID)


def build_groups_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of groups per city. A group that moves is listed in each of its cities."""
    return _build_serving_table(spark, data_dir, GROUPS_BY_CITY)


def build_events_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of first-seen details per group and event from the whole archive."""
    return _build_serving_table(spark, data_dir, EVENTS_BY_GROUP)


def append_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive into the stored events day by day; ``inserted`` flags the new rows."""
    store = ServingStore(spark, scratch_dir(spark, "serving"))
    table = store.table(EVENTS_BY_ID)
    table.insert_absent(load(spark, data_dir, "stored_events"))
    base_version = table.version()
    merge_by_day(
        store, EVENTS_BY_ID, build_archive_candidates(load_facts(spark, data_dir))
    )

    def with_inserted_flag(df: DataFrame, inserted: bool) -> DataFrame:
        return df.select(
            "event_id", lit(inserted).alias("inserted"), *EVENT_SCHEMA.names[1:]
        )

    existing_rows = with_inserted_flag(table.read(base_version), False)
    new_rows = with_inserted_flag(table.changes_since(base_version), True)
    return flatten_columns(existing_rows.unionByName(new_rows))


def upsert_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update details left stale by first-write-wins and return each event with its ``action``."""
    table = open_latest_events_table(spark, scratch_dir(spark, "latest-events"))
    table.commit(
        load(spark, data_dir, "stored_events").withColumn("action", lit("unchanged"))
    )
    upsert_events(table, load_facts(spark, data_dir))
    return flatten_columns(table.read())


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the log for all four tables; quarantine and return rejected rows with reasons."""
    quarantine = ServingStore(spark, scratch_dir(spark, "serving")).refused()
    quarantine.insert_absent(
        get_rejections(parse_facts(load(spark, data_dir, "rsvp_log"), *KEY_FACTS))
    )
    return quarantine.read()


def _build_serving_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    store = ServingStore(spark, scratch_dir(spark, "serving"))
    store.insert(build_archive_candidates(load_facts(spark, data_dir)), [spec])
    return flatten_columns(store.table(spec).read())
