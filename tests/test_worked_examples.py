"""Test analysis and audit queries on small synthetic datasets against hand-computed results."""

import pytest

from tests.builders import (
    Rsvp,
    activity_row,
    parse_utc_datetime,
    parse_epoch_ms,
    write_tables,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from turnout.queries import QUERIES


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, expected, rsvps=(), **tables):
        data_dir = write_tables(
            tmp_path, rsvps=[rsvp.archived() for rsvp in rsvps], **tables
        )
        result_df = QUERIES[query_name](spark, data_dir)
        assert {len(row) for row in expected} == {len(result_df.columns)}
        assert_same_rows(collect_sorted_rows(result_df), expected)

    return assert_query_result


def make_requests(*calls):
    """Build lookup request rows from (route, argument) or (route, argument, time) tuples."""

    def make_request(request_id, route, argument, requested_at="08:00"):
        arguments = (None, argument) if isinstance(argument, int) else (argument, None)
        return request_id, parse_utc_datetime(requested_at), route, *arguments

    return [make_request(request_id, *call) for request_id, call in enumerate(calls)]


def test_rollup_sums_rows_and_counts_distinct_members_across_cities(check):
    duplicate = Rsvp(city="Bend")
    missing_keys = Rsvp(
        event_id="", group_id=None, member_id=None, country="", state=None, city=""
    )
    expected = [
        ("city", "us", "OR", "Bend", 2, 1, 1, 1),
        ("city", "us", "OR", "bend", 1, 1, 1, 1),
        ("state", "us", "OR", None, 3, 2, 2, 1),
        ("country", "us", None, None, 3, 2, 2, 1),
        *(
            (level, None, None, None, 1, 0, 0, 0)
            for level in ("city", "state", "country")
        ),
        ("all", None, None, None, 4, 2, 2, 1),
    ]
    other_city = Rsvp(event_id="e2", group_id=2, city="bend")
    check("activity_rollup", expected, [duplicate, duplicate, other_city, missing_keys])


def test_spike_requires_five_rows_triple_baseline_and_one_day_of_history(check):
    hourly_counts = [
        ("us", "2023-12-31 00:59", 40),
        ("us", "00:00", 5),
        ("gb", "2023-12-31 23:59", 41),
        ("gb", "00:30", 5),
        ("ca", "2023-12-31 00:59", 99),
        ("ca", "01:00", 5),
        ("de", "01:00", 4),
        ("", "01:00", 9),
    ]
    rsvps = [
        Rsvp(ts, country=country) for country, ts, n in hourly_counts for _ in range(n)
    ]
    check(
        "activity_spikes",
        [
            ("us", parse_epoch_ms("00:00"), 5, 40 / 24),
            ("ca", parse_epoch_ms("01:00"), 5, 0.0),
        ],
        rsvps * 2,
    )


def test_retention_uses_utc_days_and_excludes_null_member_ids(check):
    visits = [
        (1, "2023-12-30 23:59"),
        (1, "00:00"),
        (1, "09:00"),
        (2, "2023-12-30 00:00"),
    ]
    visits += [
        (3, "2023-12-31 23:59:59.999999"),
        (3, "00:00"),
        (None, "2023-12-29 08:00"),
    ]
    expected = [
        ("2023-12-30", 0, 2, 2, 1.0),
        ("2023-12-30", 2, 1, 2, 0.5),
        ("2023-12-31", 0, 1, 1, 1.0),
        ("2023-12-31", 1, 1, 1, 1.0),
    ]
    check(
        "member_retention",
        expected,
        [Rsvp(ts, member_id=m, response="no") for m, ts in visits],
    )


def test_upcoming_events_rank_by_current_yes_count_then_time_then_id(check):
    noon = parse_epoch_ms("12:00")
    evening = parse_epoch_ms("20:00")
    rsvps = [
        *(
            Rsvp("08:00", "busy", "old", evening, member_id=member, mtime=1)
            for member in (1, 2, 3)
        ),
        Rsvp("07:00", "busy", "renamed", evening, member_id=3, response="no", mtime=2),
        Rsvp("09:00", "busy", "undated", evening, member_id=2, response="no"),
        Rsvp("11:30", "busy", "too late", evening, member_id=4, mtime=3),
        *(Rsvp("08:00", event, "tied", evening) for event in ("a", "B")),
        Rsvp("08:00", "soon", "lunch", noon),
        Rsvp("08:00", "begun", "now", parse_epoch_ms("11:30")),
        Rsvp("08:00", "nobody", "empty", noon, member_id=None, city="Salem"),
        Rsvp("08:00", "nowhere", "lost", noon, city=""),
    ]
    expected = [
        ("Bend", 1, "busy", "renamed", evening, 2),
        ("Bend", 2, "soon", "lunch", noon, 1),
        ("Bend", 3, "B", "tied", evening, 1),
    ]
    check("top_upcoming_events", expected, rsvps * 2)


def test_topic_counts_include_empty_and_duplicate_topics(check):
    rows = [
        activity_row(None, topics="A, A, "),
        activity_row(topics="a,b"),
        activity_row(topics=""),
        activity_row(country="", topics="A"),
        activity_row(country=None, topics="A"),
    ]
    expected = [
        ("us", "A", 2, 0.5),
        ("us", "", 1, 0.25),
        ("us", "a,b", 1, 0.25),
        (None, "A", 2, 1.0),
    ]
    check("topic_counts", expected, staged_activity=rows)


def test_trending_topics_exclude_window_boundaries_and_break_ties_by_name_descending(
    check,
):
    rows = [
        activity_row("05:00", topics="up, up, up, flat, A, B, C, D, a"),
        activity_row("03:00", topics="up, flat, gone"),
        *(
            activity_row(ts, topics="up, edge")
            for ts in ("2023-12-31 22:00", "04:00", "10:00")
        ),
        activity_row("09:59:59.999", country="", topics="new"),
    ]
    tied_rows = [("us", rank, topic, 1, 0, 1) for rank, topic in enumerate("aDCB", 2)]
    expected = [("us", 1, "up", 3, 1, 2), *tied_rows, (None, 1, "new", 1, 0, 1)]
    check("trending_topics", expected, staged_activity=rows)


def test_related_topics_count_each_group_once_using_latest_topic_list(check):
    group_topics = [
        (1, ["x", "B", "B", "", None]),
        (2, ["x", "a"]),
        (3, ["a"]),
        (4, []),
        (None, ["x", "B"]),
    ]
    rsvps = [Rsvp(group_id=group, topics=topics) for group, topics in group_topics * 2]
    rsvps.append(Rsvp("07:00", group_id=3, topics=["x", "B"]))
    expected = [
        ("x", 1, "a", 1, 0.75),
        ("x", 2, "B", 1, 1.5),
        ("a", 1, "x", 1, 0.75),
        ("B", 1, "x", 1, 1.5),
    ]
    check("related_topics", expected, rsvps)


def test_reschedules_are_ordered_by_mtime_and_include_reverts(check):
    updates = [("09:00", 1, 10), ("08:00", 2, 20), ("08:30", 2, 10), ("07:00", 3, 10)]
    updates += [("06:00", None, 99), ("10:00", 4, None)]
    rsvps = [
        Rsvp(ts, e, event_time=time, mtime=mtime)
        for ts, mtime, time in updates
        for e in ("e", "")
    ]
    check("event_reschedules", [("e", 1, 2, 10, 20), ("e", 2, 2, 20, 10)], rsvps * 2)


def test_coverage_audit_classifies_rows_as_on_boundary_missing_topics_or_reported(
    check,
):
    declined = Rsvp("05:00", response="no", rsvp_id=1)
    rsvps = [
        *(
            Rsvp(ts, topics=None)
            for ts in ("03:59:59.999999", "04:00", "10:00", "10:00:00.001")
        ),
        *(Rsvp(topics=topics) for topics in ([], ['"'], [None])),
        *[declined, declined, Rsvp(event_id="", topics=["", ""], response="NO")],
        Rsvp("04:00", country=""),
    ]
    check(
        "report_coverage_audit",
        [("us", 8, 2, 3, 3, 2, 1, 1), (None, 1, 1, 0, 0, 0, 0, 0)],
        rsvps,
    )


def test_consistency_audit_is_null_safe_and_distinguishes_empty_list_from_null(check):
    bend, salem = ({"country": "us", "city": city} for city in ("Bend", "Salem"))
    expected = [
        ("details_differ", "lists", 1),
        ("not_in_events_by_group", "left", None),
        ("city_not_listed", "left", None),
        ("not_in_events_by_id", "right", 2),
        ("group_not_listed", "right", 2),
    ]
    check(
        "serving_table_consistency",
        expected,
        stored_cities=[bend],
        stored_city_groups=[("Bend", 1, "Pals")],
        stored_events=[
            bend | {"event_id": "lists", "group_topics": []},
            salem | {"event_id": "left"},
            {"event_id": "same", "city": ""},
        ],
        stored_group_events=[
            bend | {"event_id": "lists", "group_id": 1},
            bend | {"event_id": "right", "group_id": 2},
            {"event_id": "same", "city": "", "group_id": 3},
        ],
    )


def test_miss_rates_by_route_and_utc_day(check):
    requests = make_requests(
        *(
            ("all_cities_by_country", country)
            for country in ("us", "us", "gb", "US", None)
        ),
        ("all_countries", None, "2023-12-31 23:59:59.999"),
        ("events_by_group", 1),
        ("events_by_group", "1"),
        ("status", None),
    )
    expected = [
        ("all_cities_by_country", "2024-01-01", 5, 2, 0.4, 5, 2),
        ("all_countries", "2023-12-31", 1, 0, 0.0, 2, 2),
        ("events_by_group", "2024-01-01", 2, 1, 0.5, 1, 1),
    ]
    check(
        "lookup_miss_rates",
        expected,
        lookup_requests=requests,
        stored_cities=[("us", "Bend"), ("us", "Salem"), ("gb", "Bath")],
        stored_group_events=[{"group_id": 1, "event_id": "e1"}],
    )


def test_near_miss_suggests_key_with_most_results(check):
    cities = ["Bend", "Bend", "bend", "O'Neals", "ONeals"]
    requested_cities = ["BEND ", "BEND ", "Bend", "oneals", "Bent", None]
    check(
        "lookup_near_misses",
        [
            ("groups_by_city", "BEND ", 2, 2, "Bend"),
            ("groups_by_city", "oneals", 1, 2, "ONeals"),
        ],
        lookup_requests=make_requests(
            *(("groups_by_city", city) for city in requested_cities)
        ),
        stored_city_groups=[
            (city, group_id, "Pals") for group_id, city in enumerate(cities)
        ],
    )


def test_ambiguous_city_names_compare_countries_case_insensitively(check):
    places = [
        ("London", "gb", 1),
        ("London", "GB", 2),
        ("London", "ca", None),
        ("london", "us", 3),
    ]
    places += [
        ("Bend", "us", 4),
        ("Bend", "US", 4),
        ("Bend", "", 5),
        ("", "us", 6),
        ("", "gb", 7),
    ]
    rsvps = [
        Rsvp(city=city, country=country, group_id=group)
        for city, country, group in places
    ]
    check(
        "ambiguous_city_names",
        [("London", "ca", 0, 2), ("London", "gb", 2, 2)],
        rsvps * 2,
    )


def test_cities_by_country_counts_requests_by_exact_argument_and_deduplicates_cities(
    check,
):
    calls = [
        ("all_cities_by_country", country) for country in ("us", "us", "US", "u%", None)
    ]
    check(
        "cities_by_country",
        [("us", "Bend", 2), ("us", "Salem", 2)],
        lookup_requests=make_requests(*calls, ("groups_by_city", "gb")),
        stored_cities=[("us", "Bend"), ("us", "Bend"), ("us", "Salem"), ("gb", "Bath")],
    )
