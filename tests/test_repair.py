"""Test backfilling the serving tables from each other, using a small synthetic dataset."""

import pytest

from tests.builders import write_tables
from tests.compare import collect_sorted_rows
from tests.conditions import stopping_at
from turnout.plans.serving.repair import repair
from turnout.plans.serving.tables import ServingStore, load_stored_tables

COMPARED_COLUMNS = ("table_name", "city", "group_id", "event_id", "group_name")

EXPECTED_INSERTED = [
    ("cities_by_country", "Salem", None, None, None),
    ("events_by_group", "Bend", 1, "lost", "Pals"),
    ("events_by_group", "Salem", 4, "via-repair", "Old"),
    ("events_by_id", "Salem", None, "B", "Old"),
    ("events_by_id", "Salem", None, "a", "New"),
    ("groups_by_city", "Salem", 4, None, "Old"),
]
EXPECTED_UNRESOLVED = [
    ("events_by_group", "Bend", None, "nameless", None),
    ("events_by_group", "Bend", None, "torn", "Twins"),
]


@pytest.fixture
def store(spark, tmp_path):
    def make_event(event_id, city, group_name, group_id=None):
        location = {"country": "us", "city": city}
        return location | {
            "event_id": event_id,
            "group_name": group_name,
            "group_id": group_id,
        }

    data_dir = write_tables(
        tmp_path / "data",
        stored_cities=[("us", "Bend")] * 2,
        stored_city_groups=[("Bend", 1, "Pals")] * 2
        + [("Bend", n, "Twins") for n in (2, 3)],
        stored_events=[
            make_event("both", "Bend", "Pals"),
            make_event("lost", "Bend", "Pals"),
            make_event("torn", "Bend", "Twins"),
            make_event("nameless", "Bend", None),
            make_event("via-repair", "Salem", "Old"),
            make_event("", "", "Pals"),
        ],
        stored_group_events=[
            make_event("both", "Bend", "Renamed", 1),
            make_event("a", "Salem", "New", 4),
            *[make_event("B", "Salem", "Old", 4)] * 2,
            make_event("B", None, "Guests", 5),
        ],
    )
    store = ServingStore(spark, str(tmp_path / "tables"))
    store.adopt(load_stored_tables(spark, data_dir))
    return store


def test_importing_tables_deduplicates_and_preserves_existing_rows(
    spark, store, tmp_path
):
    other_dir = write_tables(
        tmp_path / "other", stored_city_groups=[("Bend", n, "Late") for n in (1, 9)]
    )
    store.adopt(load_stored_tables(spark, other_dir))
    tables = store.read()
    assert [df.count() for df in tables.values()] == [1, 6, 4, 4]
    group_names = collect_sorted_rows(
        tables["groups_by_city"], "group_id", "group_name"
    )
    assert group_names == [(1, "Pals"), (2, "Twins"), (3, "Twins"), (9, "Late")]


def test_repair_inserts_missing_rows_once_and_reports_unresolved_events(store):
    first_run_df = repair(store)
    second_run_df = repair(store)
    assert (
        collect_sorted_rows(first_run_df.filter("inserted"), *COMPARED_COLUMNS)
        == EXPECTED_INSERTED
    )
    assert (
        collect_sorted_rows(first_run_df.filter("NOT inserted"), *COMPARED_COLUMNS)
        == collect_sorted_rows(second_run_df, *COMPARED_COLUMNS)
        == EXPECTED_UNRESOLVED
    )


def test_repair_can_be_retried_after_failure_between_table_writes(store):
    initial_rows = collect_sorted_rows(store.all_rows(), *COMPARED_COLUMNS)
    with stopping_at("groups_by_city"):
        repair(store)
    repair(store)
    assert set(collect_sorted_rows(store.all_rows(), *COMPARED_COLUMNS)) == {
        *initial_rows,
        *EXPECTED_INSERTED,
    }
