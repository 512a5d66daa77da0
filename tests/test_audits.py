"""Tests for audit and history queries on inputs small enough to verify by hand."""

import pytest

from tests.builders import (
    Rsvp,
    create_facts_df,
    create_dataframe,
    parse_utc_datetime,
    parse_epoch_ms,
)
from tests.compare import collect_sorted_rows
from turnout.plans.audits.delivery import audit_offsets, find_outages
from turnout.plans.audits.serving import replay_event_lookups
from turnout.plans.audits.spelling import find_spelling_variants
from turnout.plans.insights.history import build_group_history, get_latest_rsvps
from turnout.schemas import EVENT_SCHEMA, LOOKUP_REQUEST_SCHEMA, MESSAGE_SCHEMA


@pytest.mark.parametrize("block_bits", [0, 2, 12])
def test_offsets_are_compared_across_block_boundaries(spark, block_bits):
    times_by_offset = {
        2: "08:00",
        3: "08:05",
        4: "08:01",
        5: "08:01",
        7: "08:06",
        20: "07:00",
    }
    rsvps = [Rsvp(ts, offset=offset) for offset, ts in times_by_offset.items()]
    audit_df = audit_offsets(create_facts_df(spark, rsvps + rsvps[:1] * 2), block_bits)
    assert audit_df.first().asDict() == {
        "log_partition": 0,
        "first_offset": 2,
        "last_offset": 20,
        "messages": 6,
        "repeats": 2,
        "gaps": 2,
        "missing": 13,
        "backward": 2,
    }


def test_outage_must_exceed_ten_minutes_and_can_span_days(spark):
    delivered_at = "2024-01-03 00:00"
    delayed_rsvps = [
        Rsvp(delivered_at, mtime=parse_epoch_ms(ts))
        for ts in ("08:10", "09:00", "2024-01-02")
    ]
    facts_df = create_facts_df(
        spark,
        [
            Rsvp("08:00", mtime=parse_epoch_ms("09:00")),
            Rsvp("08:10"),
            *delayed_rsvps * 2,
        ],
    )
    assert collect_sorted_rows(find_outages(facts_df)) == [
        (parse_epoch_ms("08:10"), parse_epoch_ms(delivered_at), 2)
    ]


def test_lookups_are_replayed_as_of_request_time(spark):
    names_by_time = {"08:00": "first", "09:00": None, "10:00": "last"}
    messages = [
        Rsvp(ts, event_id, name).message()
        for ts, name in names_by_time.items()
        for event_id in ("e1", "old")
    ]
    lookups = [
        ("07:59", "e1"),
        ("08:00", "e1"),
        ("09:30", "e1"),
        ("10:00", "old"),
        ("11:00", None),
    ]
    requests = [
        (n, parse_utc_datetime(ts), "event_by_id", event_id, None)
        for n, (ts, event_id) in enumerate(lookups)
    ]
    replayed_df = replay_event_lookups(
        create_dataframe(spark, requests, LOOKUP_REQUEST_SCHEMA),
        create_dataframe(
            spark, [{"event_id": "old", "event_name": "kept"}], EVENT_SCHEMA
        ),
        create_dataframe(spark, messages, MESSAGE_SCHEMA),
    )
    assert collect_sorted_rows(replayed_df) == [
        (0, "too_early", None, None),
        (1, "arrived", "first", "first"),
        (2, "arrived", "first", None),
        (3, "stored", "kept", "last"),
        (4, "unknown", None, None),
    ]


def test_group_history_orders_late_arriving_rename_by_mtime(spark):
    rsvps = [
        Rsvp("08:00", mtime=1),
        Rsvp("08:10", mtime=3, country="US"),
        Rsvp("09:00", mtime=2, group_name="Mates"),
    ]
    history_df = build_group_history(create_facts_df(spark, rsvps))
    assert collect_sorted_rows(
        history_df, "version", "group_name", "valid_from_ms", "valid_to_ms"
    ) == [
        (1, "Pals", 1, 2),
        (2, "Mates", 2, 3),
        (3, "Pals", 3, None),
    ]


def test_late_arriving_stale_response_does_not_overwrite_latest(spark):
    updates = [("08:00", 2, "no"), ("09:00", 1, "yes"), ("10:00", None, "waitlist")]
    rsvps = [
        Rsvp(ts, rsvp_id=1, mtime=mtime, response=response)
        for ts, mtime, response in updates
    ]
    latest_df = get_latest_rsvps(create_facts_df(spark, rsvps * 2))
    assert collect_sorted_rows(latest_df, "response", "versions", "changed_mind") == [
        ("no", 2, True)
    ]


def test_topic_spelling_variants_are_counted_together(spark):
    topics = ["Board Games", "Board Games", '"board games" ', "Chess", "", " ", None]
    assert collect_sorted_rows(
        find_spelling_variants(create_facts_df(spark, [Rsvp(topics=topics)]))
    ) == [
        ('"board games" ', 1, "Board Games", 3),
        ("Board Games", 2, "Board Games", 3),
    ]
