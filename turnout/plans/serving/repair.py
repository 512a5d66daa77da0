"""Reconcile the serving tables to restore rows lost when a job failed between inserts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from turnout.operators.keyed import first_by_key
from turnout.operators.skew import skew_safe_join
from turnout.plans.serving.tables import (
    ALL_TABLES,
    CITIES_BY_COUNTRY,
    EVENTS_BY_GROUP,
    EVENTS_BY_ID,
    GROUPS_BY_CITY,
    ServingStore,
    TableSpec,
    flatten_tables,
    load_stored_tables,
)
from turnout.session import run_concurrently
from turnout.sources.scratch import materialize, scratch_dir


def find_missing_rows(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the rows missing from each table that can be derived from the other tables.

    Conflicts are resolved by the lowest group id or event id. The events table has no group ids, so
    they are looked up by city and group name, and left null unless exactly one group matches.
    """
    events = tables[EVENTS_BY_ID.name]
    group_events = tables[EVENTS_BY_GROUP.name]

    def select_missing(spec: TableSpec, candidates: DataFrame) -> DataFrame:
        new_rows = candidates.filter(spec.has_key()).join(
            tables[spec.name], list(spec.keys), "left_anti"
        )
        return materialize(new_rows.select(*spec.schema.names), spec.name)

    city_candidates = events.select("country", "city").union(
        group_events.select("country", "city")
    )
    group_candidates = group_events.select(*GROUPS_BY_CITY.schema.names, "event_id")
    new_groups = select_missing(
        GROUPS_BY_CITY,
        first_by_key(group_candidates, GROUPS_BY_CITY.keys, ["event_id"]),
    )

    unique_group_id = when(
        F.min("group_id") == F.max("group_id"), F.min("group_id")
    ).alias("group_id")
    groups = tables[GROUPS_BY_CITY.name].unionByName(new_groups)
    group_event_ids = group_events.select("event_id").distinct()
    unmatched_events = materialize(
        events.filter(EVENTS_BY_ID.has_key()).join(group_event_ids, "event_id", "anti"),
        "events",
    )
    group_id_lookup = groups.groupBy("city", "group_name").agg(unique_group_id)
    return {
        CITIES_BY_COUNTRY.name: select_missing(
            CITIES_BY_COUNTRY, city_candidates.distinct()
        ),
        EVENTS_BY_ID.name: select_missing(
            EVENTS_BY_ID, first_by_key(group_events, ["event_id"], ["group_id"])
        ),
        GROUPS_BY_CITY.name: new_groups,
        EVENTS_BY_GROUP.name: materialize(
            skew_safe_join(
                unmatched_events, group_id_lookup, ["city", "group_name"], "left"
            ),
            EVENTS_BY_GROUP.name,
        ),
    }


def repair(store: ServingStore) -> DataFrame:
    """Insert and return the missing rows; ``inserted`` is false if the group id is unresolved.

    Existing rows are never modified, and inserts into one table do not create missing rows in
    another. The repair is therefore idempotent and safe to retry after a partial failure.
    """
    missing = find_missing_rows(store.read())

    def insert_missing(spec: TableSpec) -> None:
        rows = missing[spec.name].filter(spec.has_key())
        if not rows.isEmpty():
            store.table(spec).commit(rows)

    run_concurrently(
        store.spark, [partial(insert_missing, spec) for spec in ALL_TABLES]
    )
    report = flatten_tables(missing)
    inserted = (col("table_name") != EVENTS_BY_GROUP.name) | col("group_id").isNotNull()
    return report.select("table_name", inserted.alias("inserted"), *report.columns[1:])


def repair_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the stored tables and return the inserted and unresolved rows."""
    store = ServingStore(spark, scratch_dir(spark, "serving"))
    store.adopt(load_stored_tables(spark, data_dir))
    return repair(store)
