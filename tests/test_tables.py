"""Test atomic writes to keyed tables and to the hourly counts stored in them."""

from itertools import pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, md5

from tests.builders import (
    Rsvp,
    create_dataframe,
    add_stream_file,
    parse_epoch_ms,
    raw_message,
)
from tests.compare import collect_sorted_rows
from tests.conditions import never_reading, stopping_at
from turnout.plans.reports.hourly_counts import HourlyCounts
from turnout.schemas import LONG, MESSAGE_SCHEMA, STRING, struct_of
from turnout.session import setting
from turnout.sources import tables
from turnout.sources.log import FileLog
from turnout.sources.tables import InsertOnlyTable, UpsertTable

SCHEMA = struct_of(key=STRING, value=LONG)


def test_insert_only_table_keeps_first_write_per_key(spark, any_size, tmp_path):
    table = InsertOnlyTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert collect_sorted_rows(table.read()) == []
    for batch in (
        [("a", 1), (None, 1)],
        [("a", 2), (None, 2), ("b", 2)],
        [("b", 3)],
        [],
    ):
        table.insert_absent(create_dataframe(spark, batch, SCHEMA))
    assert collect_sorted_rows(table.read()) == [(None, 1), ("a", 1), ("b", 2)]
    assert collect_sorted_rows(table.changes_since(1)) == [("b", 2)]


def test_key_matching_is_null_safe(spark, any_size, tmp_path):
    schema = "a int, b string"
    stored_df = create_dataframe(
        spark, [(1, None), (None, "x"), (5, "x"), (9, "x")], schema
    )
    batch_df = create_dataframe(
        spark, [(1, None), (1, ""), (None, "x"), (None, None), (5, "x")], schema
    )
    table = InsertOnlyTable(spark, str(tmp_path), stored_df.schema, ["a", "b"])
    table.commit(stored_df)
    assert collect_sorted_rows(table.absent(batch_df)) == [(None, None), (1, "")]


def test_compaction_preserves_latest_upsert_per_key(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.commit(create_dataframe(spark, [("a", 1), ("b", 1), (None, 1)], SCHEMA))
    table.commit(create_dataframe(spark, [("a", None), (None, 2)], SCHEMA))
    obsolete_dirs = table.compact()
    table.commit(create_dataframe(spark, [("b", 3)], SCHEMA))

    assert collect_sorted_rows(table.read()) == [(None, 2), ("a", None), ("b", 3)]
    assert collect_sorted_rows(table.read(1)) == [(None, 1), ("a", 1), ("b", 1)]
    assert len(obsolete_dirs) == 2
    assert not any(
        directory in path
        for directory in obsolete_dirs
        for path in table.read().inputFiles()
    )


@pytest.mark.parametrize(("kind", "winner"), [(InsertOnlyTable, 1), (UpsertTable, 14)])
def test_accumulated_commits_are_auto_compacted(
    spark, monkeypatch, tmp_path, kind, winner
):
    monkeypatch.setattr(tables, "FOLD", 3)
    table = kind(spark, str(tmp_path), SCHEMA, ["key"])
    for version in range(1, 15):
        table.commit(
            create_dataframe(
                spark, [("shared", version), (f"own{version:02d}", version)], SCHEMA
            )
        )
    assert collect_sorted_rows(table.read(), "value") == sorted(
        zip([*range(1, 15), winner])
    )
    assert len(collect_sorted_rows(table.changes_since(4))) == 11
    # Expect one directory each for versions 1-9, 10-12, 13 and 14.
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 4


def test_obsolete_directories_are_not_read_after_compaction(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(tables, "FOLD", 3)
    table, obsolete_dirs = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"]), []
    for version in range(1, 8):
        table.commit(create_dataframe(spark, [(str(version), version)], SCHEMA))
        obsolete_dirs += table.compact() if version == 4 else []
    assert table.read().count() == 7
    assert not any(
        directory in path
        for directory in obsolete_dirs
        for path in table.read().inputFiles()
    )


def test_large_write_produces_files_with_disjoint_key_ranges(
    spark, as_if_large, tmp_path
):
    df = (
        spark.range(5000)
        .select(md5(col("id").cast("string")), "id")
        .toDF(*SCHEMA.names)
    )
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        table.commit(df)
    by_file = table.read().withColumn("file", input_file_name()).groupBy("file")
    key_ranges = collect_sorted_rows(
        by_file.agg(F.min("key"), F.max("key")).drop("file")
    )
    assert len(key_ranges) > 1 and all(
        previous[1] < current[0] for previous, current in pairwise(key_ranges)
    )
    for num_keys in (0, 20, 2000):
        assert (
            table.read_matching(df.filter(col("value") < num_keys)).count() == num_keys
        )


def test_small_batch_reads_only_parquet_pages_with_matching_keys(
    spark, as_if_large, tmp_path
):
    df = spark.range(1_000_000)
    table = UpsertTable(spark, str(tmp_path), df.schema, ["id"])
    table.commit(df)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        matched_df = table.read_matching(df.filter("id < 30 OR id >= 999970"))
        assert len(matched_df.collect()) == 60
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 50_000


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.commit(create_dataframe(spark, [("0", 1)], SCHEMA))
    id_col = col("id")
    failing_df = spark.range(0, 8, 1, 8).select(
        id_col.cast("string"), (1 / (7 - id_col)).cast("long")
    )
    with pytest.raises(PySparkException):
        table.commit(failing_df.toDF(*SCHEMA.names))
    assert collect_sorted_rows(table.read()) == [("0", 1)]

    table.commit(create_dataframe(spark, [("1", 2)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [("0", 1), ("1", 2)]


def test_hourly_counts_process_each_message_exactly_once(spark, tmp_path):
    table = HourlyCounts(spark, str(tmp_path))
    messages = [
        Rsvp("07:00").message(),
        Rsvp("08:59", topics=[""]).message(),
        raw_message(None),
    ]
    table.refresh(create_dataframe(spark, messages, MESSAGE_SCHEMA))

    messages += [
        Rsvp("07:30").message(),
        Rsvp("09:00", country="", partition=1, offset=0).message(),
    ]
    with stopping_at("offsets"):
        table.refresh(create_dataframe(spark, messages, MESSAGE_SCHEMA))
    assert collect_sorted_rows(table.read()) == [
        (parse_epoch_ms("07:00"), "us", 1, 1),
        (parse_epoch_ms("08:00"), "us", 1, 0),
    ]

    for _ in range(2):
        table.refresh(create_dataframe(spark, messages, MESSAGE_SCHEMA))
    expected_changes = [
        (parse_epoch_ms("07:00"), "us", 2, 2),
        (parse_epoch_ms("09:00"), None, 1, 1),
    ]
    assert collect_sorted_rows(table.counts.changes_since(1)) == expected_changes
    assert collect_sorted_rows(table.read()) == sorted(
        [*expected_changes, (parse_epoch_ms("08:00"), "us", 1, 0)]
    )


def test_hourly_counts_skip_processed_files_with_many_log_partitions(spark, tmp_path):
    def append_messages(timestamp):
        messages = [
            Rsvp(timestamp, partition=partition).message() for partition in range(100)
        ]
        return FileLog(add_stream_file(tmp_path / "log", messages, MESSAGE_SCHEMA))

    table = HourlyCounts(spark, str(tmp_path / "counts"))
    table.follow(append_messages("08:00"))
    with never_reading(tmp_path / "log"):
        table.follow(append_messages("08:30"))
    assert collect_sorted_rows(table.read()) == [
        (parse_epoch_ms("08:00"), "us", 200, 200)
    ]
