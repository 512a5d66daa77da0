"""Ten synthetic RSVPs whose report and lookup results can be verified by hand.

A report run at 11:30 covers 04:00 to 10:00, or 07:00 to 10:00 for the groups-per-state report.
"""

from tests.builders import Rsvp, parse_utc_datetime

RUN_AT = parse_utc_datetime("11:30")

_TRAIL_PALS_GROUP = (1, 'Trail "Pals"', "us", "OR", "Bend", ["Hiking", "Camping"])
RSVPS = [
    Rsvp("03:00", "e1", "Hike", 1000, *_TRAIL_PALS_GROUP),
    Rsvp("04:00", "e2", "Talk", 2000, 2, "Devs, Inc", "gb", None, "London", ["Tech"]),
    Rsvp("07:30", "e1", "Hike v2", 1001, *_TRAIL_PALS_GROUP),
    Rsvp("08:00", "e1", "Hike v2", 1001, *_TRAIL_PALS_GROUP, response="no"),
    Rsvp(
        "08:10", "e3", "Run", 3000, 3, "Trail Pals", "us", "OR", "Portland", ["Fitness"]
    ),
    Rsvp("08:20", "e4", "Meet", 4000, 4, "Quiet", "us", "CA", "O'Neals", []),
    Rsvp("08:30", "e5", "Walk", 5000, 5, "Nomads", "us", None, "Bend", ["Fitness"]),
    Rsvp(
        "09:00",
        "e6",
        "Taste",
        6000,
        6,
        "Café Club",
        "ca",
        "ON",
        "London",
        ["Food, Wine"],
    ),
    Rsvp("09:10", "e7", "Draw", None, 7, "Ink", "xk", None, "Prizren", ["Zoo", "art"]),
    Rsvp("10:00", "e8", "Demo", 8000, 2, "Devs Ltd", "gb", None, "London", ["Tech"]),
]

EXPECTED_REPORTS = {
    "query1": {
        "time_start": "4:00",
        "time_end": "10:00",
        "statistics": [{"ca": 1}, {"us": 4}, {"xk": 1}],
    },
    "query2": {
        "time_start": "7:00",
        "time_end": "10:00",
        "statistics": [{"OR": ["Trail Pals"]}, {"unknown": ["Nomads"]}],
    },
    "query3": {
        "time_start": "4:00",
        "time_end": "10:00",
        "statistics": [{"ca": {"Wine": 1}}, {"us": {"Hiking": 2}}, {"xk": {"art": 1}}],
    },
}
