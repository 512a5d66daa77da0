"""End-to-end CLI tests, from raw JSON Lines input to printed output."""

import json
import os

import pytest

from tests.builders import add_stream_file, parse_utc_datetime, write_tables
from tests.compare import collect_sorted_rows
from tests.morning import EXPECTED_REPORTS, RSVPS
from turnout.cli import COMMANDS, build_parser, main
from turnout.plans.reports.hourly_counts import HourlyCounts
from turnout.schemas import MESSAGE_SCHEMA
from turnout.streaming import first_seen
from turnout.streaming.headcounts import Headcounts


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command, expanding ``@`` to the temp directory, and return its stdout lines."""

    def run_command(command: str) -> list[str]:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.fixture
def landed_feed(tmp_path):
    (tmp_path / "feed").mkdir()
    for rsvp in RSVPS:
        path = tmp_path / "feed" / f"{rsvp.offset}.jsonl"
        path.write_text(f"\n{json.dumps(rsvp.record())}\n")
        os.utime(path, (parse_utc_datetime(rsvp.at).timestamp(),) * 2)


def test_every_command_prints_help(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit) as exc_info:
            build_parser().parse_args([command.__name__.replace("_", "-"), "--help"])
        assert exc_info.value.code == 0
        assert command.__doc__.split()[0] in capsys.readouterr().out


def test_update_builds_lookups_and_reports_from_feed(run, landed_feed):
    run("update --feed @feed --root @root --as-of 2024-01-01T11:30")
    (event,) = run("lookup --tables @root/tables --route event_by_id --argument e1")
    assert json.loads(event) == {
        "event_name": "Hike",
        "event_time": "1970-01-01T00:00:01.000Z",
        "group_topics": ["Hiking", "Camping"],
        "group_name": 'Trail "Pals"',
        "city": "Bend",
        "country": "us",
    }
    for name, expected in EXPECTED_REPORTS.items():
        (document,) = run(f"show-report --root @root/reports --report {name}")
        assert json.loads(document) == expected


def test_empty_feed_returns_empty_results(run, tmp_path):
    (tmp_path / "feed").mkdir()
    run("update --feed @feed --root @root")
    assert run("lookup --tables @root/tables --route all_countries") == []
    (document,) = run("show-report --root @root/reports --report query1")
    assert json.loads(document)["statistics"] == []


def test_pipeline_stages_run_individually(run, landed_feed):
    run("publish --feed @feed --log @log --quarantine @bad-lines --checkpoint @c1")
    run(
        "load-tables --log @log --tables @tables --checkpoint @c2 --start 2024-01-01T09:05"
    )
    countries = run("lookup --tables @tables --route all_countries")
    assert sorted(countries) == ['{"country":"gb"}', '{"country":"xk"}']

    run("stage --log @log --output @csv --quarantine @bad-messages --checkpoint @c3")
    run("import-activity --activity @csv --output @days --quarantine @bad-rows")
    run(
        "reports --activity @days --layout days --output @reports --as-of 2024-01-01T11:30"
    )
    (document,) = run("show-report --root @reports --report query3")
    assert json.loads(document) == EXPECTED_REPORTS["query3"]


def test_backfills_from_archive(run, spark, tmp_path):
    add_stream_file(
        tmp_path / "log", [rsvp.message() for rsvp in RSVPS], MESSAGE_SCHEMA
    )
    run("archive --log @log --output @data/rsvps.parquet --quarantine @bad")
    assert len(run("query --name new_events_by_country --data @data")) == 4
    run("query --name event_facts --data @data --output @facts")
    run("replay-archive --data @data --log @replayed")
    for directory in ("facts", "replayed"):
        assert spark.read.parquet(str(tmp_path / directory)).count() == len(RSVPS)

    run("derive-activity --data @data --output @days --day 2024-01-01")
    run("past-reports --activity @days --layout days --output @past --day 2024-01-01")
    assert len(list((tmp_path / "past").rglob("part-*"))) == 72

    for _ in range(2):
        run("build-tables --data @data --tables @tables")
    assert len(run("compact --root @tables")) == 10
    assert run("repair-tables --tables @tables") == []
    assert len(run("lookup --tables @tables --route events_by_group --argument 2")) == 2


def test_new_event_reports_use_full_state_names(run, tmp_path):
    archived = [rsvp.archived() for rsvp in RSVPS]
    write_tables(tmp_path / "data", rsvps=archived, state_names=[("OR", "Oregon")])
    run("new-event-reports --data @data --output @reports --as-of 2024-01-01T11:30")
    (document,) = run("show-report --root @reports --report query2")
    expected = [{"CA": ["Quiet"]}, {"Oregon": ["Trail Pals"]}, {"unknown": ["Nomads"]}]
    assert json.loads(document) == EXPECTED_REPORTS["query2"] | {"statistics": expected}


def test_log_consumer_commands(run, spark, tmp_path):
    write_tables(tmp_path / "data")
    for rsvps in (RSVPS[:4], RSVPS[4:]):
        add_stream_file(
            tmp_path / "log", [rsvp.message() for rsvp in rsvps], MESSAGE_SCHEMA
        )
        run("hourly-counts --log @log --output @counts")
        run("tail --log @log --output @tail --checkpoint @c0")
    assert spark.read.parquet(str(tmp_path / "tail")).count() == len(RSVPS[4:])
    assert len(run("compact --store hourly-counts --root @counts")) == 4
    assert HourlyCounts(spark, str(tmp_path / "counts")).read().count() == 7
    run(
        "announce --log @log --tables @tables --data @data --output @new --checkpoint @c1"
    )
    assert first_seen.announcements(spark, str(tmp_path / "new")).read().count() == 8
    run("clean-log --log @log --output @clean --checkpoint @c2")
    run("headcounts --log @clean/changes-* --output @heads --checkpoint @c3")
    declined_df = (
        Headcounts(spark, str(tmp_path / "heads")).read().filter("declined > 0")
    )
    assert collect_sorted_rows(declined_df) == [("e1", 0, 1, 0, 0)]

    run("stage --log @log --output @csv --quarantine @bad --checkpoint @c4")
    run(
        "live-report --report query1 --activity @csv --output @windows --checkpoint @c5"
    )
    assert spark.read.parquet(str(tmp_path / "windows")).count() == 11
    run("bursts --activity @csv --output @bursts --checkpoint @c6")
    assert spark.read.parquet(str(tmp_path / "bursts")).isEmpty()
