"""Generate a small dataset with frequent nulls, ties, duplicates, skewed keys and edge-case strings.

All data is synthetic, and some messages are intentionally malformed.
"""

import random
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

from tests.builders import Rsvp, parse_utc_datetime, parse_epoch_ms, write_tables

EDGE_CASE_NAMES = [
    'Trail "Pals"',
    "Trail Pals",
    " padded ",
    "a|b",
    "line\nbreak",
    "carriage\r\nreturn",
    "tab\there",
    "back\\",
    '"',
    "#first",
    "O'Neals, Inc",
    "null",
    "NA",
    "Ｚen",
    "🧶 yarn",
]
NAMES = [*EDGE_CASE_NAMES, "", None]
TOPICS = [
    "art",
    "Art",
    '"art"',
    "Zoo",
    "Food, Wine",
    "Wine",
    "Hiking",
    "Ｚen",
    "🧶",
    '"',
    "",
    None,
]
COUNTRIES = ["us"] * 6 + ["US", "gb", "ca", "xk", " us", "unknown", "", None]
STATES = ["OR", "OR", "CA", "ca", "ZZ", "", None]
CITIES = ["Bend"] * 4 + ["bend", "London", "O'Neals", "%", " ", "", None]
EVENT_IDS = (
    ["hot"] * 20 + ["7", "07", "", None] + [f"e{number}" for number in range(40)]
)
GROUP_IDS = [2**40] * 12 + [0, -5, None] + list(range(1, 22))
MEMBER_IDS = [1] * 70 + [None] * 5 + list(range(-3, 130))
MALFORMED_PAYLOADS = [
    "",
    "  ",
    "[]",
    "null",
    "<html>",
    '{"event": {"event_id": "cut',
    "{}{}",
]
SCHEMA_MISMATCH_PAYLOADS = [
    "{}",
    '{"event": {"event_id": 7, "time": "soon"}, "group": {"group_id": "1", "group_city": "Bend"}}',
    '{"event": [], "group": {"group_country": "us", "group_topics": {}, "group_name": true}}',
]
REPORT_TEXTS = [
    "",
    '{"time_start": "4:00", "statistics": [{"us": 3}, {"US": 3}, {"us": 3}]}',
    '{"time_end": "1:00", "statistics": [{"OR": ["a", "a", ""]}, {"CA": []}]}',
    '{"statistics": [{"us": {"Food, Wine": 2}}], "time_start": "19:00", "time_end": "1:00"}',
    '{"statistics": []}',
    '{"statistics": [{"us": 1, "gb": 2}]}',
    '{"time_start": "4:00"}',
    '{"statistics": [{"us": 3}',
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write all tables to ``data_dir`` and return its path."""
    rng = random.Random(seed)
    rsvps = [_random_rsvp(rng, offset) for offset in range(600) if rng.random() < 0.9]
    rsvps += [replace(rsvp, at=_random_time(rng), partition=3) for rsvp in rsvps[::15]]
    lines = [rsvp.line() | {"line_id": line_id} for line_id, rsvp in enumerate(rsvps)]
    messages = [rsvp.message() for rsvp in rsvps]
    for line, message, payload in zip(
        lines[::7], messages[::7], (MALFORMED_PAYLOADS + SCHEMA_MISMATCH_PAYLOADS) * 2
    ):
        line["line_text"] = message["value"] = payload
    messages[1]["value"] = None

    stored_ids = ["hot", "07", "", "past", *(f"e{number}" for number in range(12))]
    events = [_random_stored_event(rng, event_id) for event_id in stored_ids]
    group_events = events[4:] + [
        _random_stored_event(rng, event_id) for event_id in ("hot", "e30")
    ]
    cities = dict.fromkeys(city for city in CITIES if city is not None)
    return write_tables(
        data_dir,
        feed_lines=lines,
        rsvp_log=messages,
        rsvps=[rsvp.archived() for rsvp in rsvps + rsvps[::10] + rsvps[:1] * 40],
        staged_activity=[_make_activity_row(rsvp, rng) for rsvp in rsvps + rsvps[::10]],
        stored_cities=[
            ("us", "Bend"),
            ("us", "%"),
            ("gb", "London"),
            ("de", ""),
            ("", "Bend"),
        ],
        stored_events=events,
        stored_city_groups=[
            (c, g, rng.choice(NAMES)) for c in cities for g in (1, 2**40)
        ],
        stored_group_events=[
            e | {"group_id": g} for e in group_events for g in (3, 2**40)
        ],
        lookup_requests=[_random_request(rng, request_id) for request_id in range(300)],
        report_lines=[
            line for file_id in range(60) for line in _random_report_file(rng, file_id)
        ],
        country_names=[("US", "United States"), ("CA", "Canada"), ("NA", "Namibia")],
        state_names=[("OR", "Oregon"), ("CA", "California")],
    )


def _random_time(rng: random.Random) -> str:
    """Return a random timestamp on or near an hour boundary, usually in or around the report window."""
    hour = rng.choice([3, 4, 6, 7, 8, 9, 10, 11, 0, -2, -24, rng.randrange(-72, 24)])
    offset_us = rng.choice([0, 0, 0, 500, 1000, -1000, 600_000_000, 1_200_001_000])
    return f"{parse_utc_datetime('00:00') + timedelta(hours=hour, microseconds=offset_us):%Y-%m-%d %H:%M:%S.%f}"


def _random_topics(rng: random.Random) -> list[str | None] | None:
    length = rng.choice([None, 0, 1, 1, 3, 3, 8, 8])
    return None if length is None else rng.choices(TOPICS, k=length)


def _random_rsvp(rng: random.Random, offset: int) -> Rsvp:
    ingest_time = _random_time(rng)
    lat, lon = rng.choice(
        [(44.0, -121.0), (0.0, 179.9997), (0.0, -180.0), (89.9995, 10.0)]
    )
    lat = lat + rng.uniform(0, 0.002)
    lon = lon + rng.uniform(0, 0.0004)
    venue = {"venue_id": rng.randrange(40), "lat": lat, "lon": lon}
    return Rsvp(
        at=ingest_time,
        event_id=rng.choice(EVENT_IDS) if rng.random() < 0.8 else f"once{offset}",
        event_name=rng.choice(NAMES),
        event_time=rng.choice(
            [
                None,
                0,
                parse_epoch_ms("11:30"),
                parse_epoch_ms("20:00"),
                parse_epoch_ms("20:00"),
                parse_epoch_ms("21:00"),
            ]
        ),
        group_id=rng.choice(GROUP_IDS),
        group_name=rng.choice(NAMES),
        country=rng.choice(COUNTRIES),
        state=rng.choice(STATES),
        city=rng.choice(CITIES),
        topics=_random_topics(rng),
        response=rng.choice(["yes", "yes", "yes", "no", "no", "YES", "", None]),
        guests=rng.choice([0, 2, -1, 2**31 - 1, None]),
        member_id=rng.choice(MEMBER_IDS),
        rsvp_id=rng.choice([None, 1, rng.randrange(200), rng.randrange(200)]),
        mtime=rng.choice(
            [
                None,
                parse_epoch_ms(ingest_time),
                parse_epoch_ms(ingest_time) - 700_000,
                parse_epoch_ms(_random_time(rng)),
            ]
        ),
        venue=rng.choice([venue, venue, venue | {"lat": 0.0, "lon": 0.0}, {}, None]),
        partition=rng.randrange(3),
        offset=offset,
    )


def _make_activity_row(rsvp: Rsvp, rng: random.Random) -> tuple:
    topics = (
        None if rsvp.topics is None else ", ".join(name or "" for name in rsvp.topics)
    )
    ingest_ms = parse_epoch_ms(rsvp.at) if rng.random() < 0.95 else None
    return rsvp.event_id, rsvp.group_name, rsvp.country, rsvp.state, topics, ingest_ms


def _random_stored_event(rng: random.Random, event_id: str) -> dict:
    return {
        "event_id": event_id,
        "country": rng.choice(COUNTRIES),
        "city": rng.choice(CITIES),
        "event_time": rng.choice([None, parse_utc_datetime(_random_time(rng))]),
        "event_name": rng.choice(NAMES),
        "group_name": rng.choice(NAMES),
        "group_topics": _random_topics(rng),
    }


def _random_request(rng: random.Random, request_id: int) -> tuple:
    route, arguments = rng.choice(
        [
            ("all_cities_by_country", COUNTRIES),
            ("event_by_id", EVENT_IDS),
            ("event_by_id", ["e20", "e21", "HOT", "never"]),
            ("groups_by_city", [*CITIES, "ONeals", "BEND "]),
            ("events_by_group", ["Bend"]),
            ("all_countries", [None, "us"]),
            ("status", [None]),
        ]
    )
    argument = rng.choice(arguments)
    group_id = rng.choice(GROUP_IDS)
    return request_id, parse_utc_datetime(_random_time(rng)), route, argument, group_id


def _random_report_file(rng: random.Random, file_id: int) -> list[tuple]:
    folder = rng.choice(["query1", "query2", "query3", "query4"])
    texts = rng.choices(REPORT_TEXTS, k=rng.randint(1, 3))
    return [
        (file_id, line_no, folder, parse_utc_datetime("11:30"), text)
        for line_no, text in enumerate(texts)
    ]
