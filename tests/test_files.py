"""Round-trip tests for archived records and activity rows."""

import csv
import json
from datetime import date
from itertools import product

import pytest

from tests.builders import (
    Rsvp,
    create_facts_df,
    create_dataframe,
    parse_epoch_ms,
    raw_message,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.odd_tables import EDGE_CASE_NAMES
from turnout import schemas
from turnout.plans.ingest.activity import backfill_activity, import_activity_csv
from turnout.plans.ingest.archive import (
    archive_messages,
    decode,
    replay,
    replay_archive_to_log,
)
from turnout.plans.ingest.facts import load_archive
from turnout.sources.activity import (
    read_activity_csv,
    read_partitioned_activity,
    write_activity_csv,
)
from turnout.sources.log import FileLog

BOM = "\N{BYTE ORDER MARK}"

# Cover every string of up to three characters that a CSV parser may treat specially.
SPECIAL_CHARS = ['"', ",", "\n", "\r", "\\", " ", "\t", "#", "'", "\0", BOM, "a"]
TEXTS = EDGE_CASE_NAMES + [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in product(SPECIAL_CHARS, repeat=length)
]
ROWS = [(text, text, None, "007", text, i) for i, text in enumerate(TEXTS)]
ROWS += [("e", "long " * 5000, "us", None, "A, B", -1), (None,) * 6]


@pytest.mark.parametrize("header", [False, True])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, header):
    path = str(tmp_path / "csv")
    write_activity_csv(
        create_dataframe(spark, ROWS, schemas.ACTIVITY_SCHEMA), path, header
    )
    assert_same_rows(collect_sorted_rows(read_activity_csv(spark, path, header)), ROWS)


def test_csv_round_trip_preserves_leading_bom_in_first_field(spark, tmp_path):
    rows = [(f"{BOM}e1", "Pals", "us", None, "A", 0)]
    write_activity_csv(
        create_dataframe(spark, rows, schemas.ACTIVITY_SCHEMA), str(tmp_path / "csv")
    )
    assert collect_sorted_rows(read_activity_csv(spark, str(tmp_path / "csv"))) == rows


def test_csv_is_compatible_with_stdlib_csv(spark, tmp_path):
    rows = [
        ("e1", name, "us", None, "A, B", i) for i, name in enumerate(EDGE_CASE_NAMES)
    ]
    with open(
        tmp_path / "theirs.csv", "w", newline="", encoding="utf-8-sig"
    ) as input_file:
        csv.writer(input_file).writerows(rows)
    activity_df = read_activity_csv(spark, str(tmp_path / "theirs.csv"))
    assert_same_rows(collect_sorted_rows(activity_df), rows)

    write_activity_csv(activity_df, str(tmp_path / "ours"))
    (output_path,) = (tmp_path / "ours").glob("*.csv")
    assert b'e1,Trail Pals,us,,"A, B",1\n' in output_path.read_bytes()
    with open(output_path, newline="", encoding="utf-8") as output_file:
        assert [row[1] for row in csv.reader(output_file)] == EDGE_CASE_NAMES


def test_import_quarantines_malformed_rows_and_is_idempotent(spark, tmp_path):
    # Synthetic data: two of the rows are malformed.
    (tmp_path / "in.csv").write_text(
        f"e1,Pals,us,,A,{parse_epoch_ms('23:59')}\ne2,Pa\ne3,Pals,us,OR,A,soon\n"
    )
    paths = [str(tmp_path / name) for name in ("in.csv", "table", "quarantine")]
    for _ in range(2):
        import_activity_csv(spark, *paths)
    stored_df = read_partitioned_activity(spark, paths[1])
    assert collect_sorted_rows(stored_df, "event_id", "state", "ingest_date") == [
        ("e1", None, date(2024, 1, 1))
    ]
    assert collect_sorted_rows(spark.read.parquet(paths[2]), "event_id") == [
        ("e2",),
        ("e3",),
    ]


def test_imports_for_same_day_do_not_overwrite_each_other(spark, tmp_path):
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    for event_ids in ("ab", "c", "ab"):
        (tmp_path / event_ids).write_text(
            "".join(f"{e},Pals,us,,A,{parse_epoch_ms('08:00')}\n" for e in event_ids)
        )
        import_activity_csv(
            spark, str(tmp_path / event_ids), table_path, quarantine_path
        )
    assert collect_sorted_rows(
        read_partitioned_activity(spark, table_path), "event_id"
    ) == [("a",), ("b",), ("c",)]


def test_backfill_overwrites_only_target_date_partition(spark, tmp_path):
    table_path = str(tmp_path / "table")
    timestamps = ["2023-12-31 23:59:59.999999", "00:00", "2024-01-02 00:00"]
    backfill_activity(
        create_facts_df(spark, [Rsvp(ts, "old") for ts in timestamps]), table_path
    )
    backfill_activity(
        create_facts_df(spark, [Rsvp(ts, "new") for ts in timestamps]),
        table_path,
        date(2024, 1, 1),
    )
    assert collect_sorted_rows(
        read_partitioned_activity(spark, table_path), "ingest_date", "event_id"
    ) == [
        (date(2023, 12, 31), "old"),
        (date(2024, 1, 1), "new"),
        (date(2024, 1, 2), "old"),
    ]


def test_archive_quarantines_malformed_messages(spark, tmp_path):
    # Synthetic data: truncated, empty and null messages.
    messages = [Rsvp().message(), *map(raw_message, ['{"rsvp_id": ', "", None])]
    archive_path = str(tmp_path / "rsvps.parquet")
    quarantine_path = str(tmp_path / "quarantine")
    archive_messages(
        create_dataframe(spark, messages, schemas.MESSAGE_SCHEMA),
        archive_path,
        quarantine_path,
    )
    assert collect_sorted_rows(
        load_archive(spark, str(tmp_path)), "group.group_city"
    ) == [("Bend",)]
    assert collect_sorted_rows(spark.read.parquet(quarantine_path), "value") == [
        (None,),
        ("",),
        ('{"rsvp_id": ',),
    ]


@pytest.mark.parametrize("data", ["odd", "sample"])
def test_replayed_archive_decodes_to_original_records(
    spark, any_size, tmp_path, request, data
):
    archive_df = load_archive(spark, request.getfixturevalue(data))
    log = FileLog(str(tmp_path / "log"))
    replay(archive_df, log)
    decoded_df = decode(log.read(spark)).select(*archive_df.columns)
    sort_columns = schemas.POSITION_COLUMNS
    assert (
        decoded_df.sort(*sort_columns).collect()
        == archive_df.distinct().sort(*sort_columns).collect()
    )


def test_replayed_messages_are_plain_json(spark, odd):
    messages = replay_archive_to_log(spark, odd).collect()
    assert len(messages) == load_archive(spark, odd).distinct().count()
    for message in messages:
        record = json.loads(message.value)
        topics = record["group"].get("group_topics")
        assert message.event_name == record["event"].get("event_name")
        assert message.topic_count == (None if topics is None else len(topics))
