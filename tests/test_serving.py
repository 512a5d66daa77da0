"""Test that serving tables keep the first RSVP per key and that lookups query them correctly."""

import pytest

from tests.builders import Rsvp, create_facts_df, create_dataframe, raw_message
from tests.compare import collect_sorted_rows
from tests.conditions import stopping_at
from tests.morning import RSVPS
from turnout.plans.serving.builds import (
    open_latest_events_table,
    merge_by_day,
    upsert_events,
)
from turnout.plans.serving.lookups import run_lookup
from turnout.plans.serving.tables import (
    EVENTS_BY_ID,
    ServingStore,
    build_archive_candidates,
    flatten_columns,
    parse_message_candidates,
)
from turnout.schemas import MESSAGE_SCHEMA

TALK = ("Talk", 2000, "Tech", "Devs, Inc", "London", "gb")
DEMO = ("Demo", 8000, "Tech", "Devs Ltd", "London", "gb")


@pytest.fixture(scope="module")
def filled_store(spark, tmp_path_factory):
    store = ServingStore(spark, str(tmp_path_factory.mktemp("serving")))
    store.insert(build_archive_candidates(create_facts_df(spark, reversed(RSVPS))))
    return store


@pytest.mark.parametrize(
    ("route", "argument", "expected"),
    [
        ("all_countries", None, [("ca",), ("gb",), ("us",), ("xk",)]),
        ("all_cities_by_country", "us", [("Bend",), ("O'Neals",), ("Portland",)]),
        ("all_cities_by_country", "US", []),
        ("all_cities_by_country", "us' OR 'a' = 'a", []),
        (
            "event_by_id",
            "e1",
            [("Hike", 1000, "Hiking|Camping", 'Trail "Pals"', "Bend", "us")],
        ),
        ("event_by_id", "e7", [("Draw", None, "Zoo|art", "Ink", "Prizren", "xk")]),
        ("event_by_id", "e%", []),
        ("event_by_id", 1, []),
        ("event_by_id", None, []),
        (
            "groups_by_city",
            "London",
            [("London", "Café Club", 6), ("London", "Devs, Inc", 2)],
        ),
        ("groups_by_city", "O'Neals", [("O'Neals", "Quiet", 4)]),
        ("events_by_group", 2, [DEMO, TALK]),
        ("events_by_group", "2", [DEMO, TALK]),
        ("events_by_group", "two", []),
    ],
)
def test_lookups_return_expected_rows(filled_store, route, argument, expected):
    assert (
        collect_sorted_rows(flatten_columns(run_lookup(filled_store, route, argument)))
        == expected
    )


def test_event_details_preserve_types_and_exclude_ids(filled_store):
    assert dict(run_lookup(filled_store, "events_by_group", 2).dtypes) == {
        "event_name": "string",
        "event_time": "timestamp",
        "group_topics": "array<string>",
        "group_name": "string",
        "city": "string",
        "country": "string",
    }


def test_row_rejected_by_one_table_is_still_inserted_into_others(spark, tmp_path):
    store = ServingStore(spark, str(tmp_path))
    # The second message is synthetic and intentionally malformed.
    messages_df = create_dataframe(
        spark, [Rsvp(event_id="").message(), raw_message("{oops")], MESSAGE_SCHEMA
    )
    for _ in range(2):
        store.insert(parse_message_candidates(messages_df))
    row_counts = {name: df.count() for name, df in store.read().items()}
    assert row_counts == dict(
        cities_by_country=1, events_by_id=0, groups_by_city=1, events_by_group=0
    )
    assert collect_sorted_rows(store.refused().read(), "reason", "table_name") == [
        ("missing_event_id", "events_by_group"),
        ("missing_event_id", "events_by_id"),
        *(("unreadable", name) for name in sorted(row_counts)),
    ]


def test_merge_by_day_processes_oldest_first_and_is_idempotent(spark, tmp_path):
    store = ServingStore(spark, str(tmp_path))
    events_table = store.table(EVENTS_BY_ID)
    rsvps = [
        Rsvp("2024-01-02 08:00", "e1", "renamed"),
        Rsvp("2024-01-02 09:00", "e2", "second"),
        Rsvp("23:59", "e1", None),
        Rsvp("08:00", None),
    ]
    candidates = build_archive_candidates(create_facts_df(spark, rsvps * 2))
    for _ in range(2):
        merge_by_day(store, EVENTS_BY_ID, candidates)
    assert collect_sorted_rows(events_table.read(), "event_id", "event_name") == [
        ("e1", None),
        ("e2", "second"),
    ]
    assert collect_sorted_rows(store.refused().read(), "reason") == [
        ("missing_event_id",)
    ]


def test_upsert_events_uses_latest_rsvp_and_writes_only_changes(spark, tmp_path):
    table = open_latest_events_table(spark, str(tmp_path / "events"))
    rsvps = [
        Rsvp("08:00", "e1", "first", mtime=1),
        Rsvp("08:00", "e2", "steady", topics=None),
    ]
    upsert_events(table, create_facts_df(spark, rsvps))

    rsvps += [
        Rsvp("09:00", "e1", "renamed", mtime=3),
        Rsvp("10:00", "e1", "late", mtime=2),
    ]
    with stopping_at("events"):
        upsert_events(table, create_facts_df(spark, rsvps))
    assert collect_sorted_rows(table.read(), "event_name") == [("first",), ("steady",)]

    for _ in range(2):
        upsert_events(table, create_facts_df(spark, rsvps))
    assert collect_sorted_rows(table.read(), "event_name") == [
        ("renamed",),
        ("steady",),
    ]
    assert collect_sorted_rows(table.changes_since(1), "event_id") == [("e1",)]
    assert table.changes_since(2).isEmpty()
