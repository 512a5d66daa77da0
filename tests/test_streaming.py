"""Test that streaming results are independent of micro-batch boundaries, failures and restarts."""

import os
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    Rsvp,
    activity_row,
    create_dataframe,
    add_stream_file,
    parse_epoch_ms,
    raw_line,
    raw_message,
)
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.conditions import never_reading, stopping_at
from tests.morning import RSVPS, RUN_AT
from turnout.defaults import LOADER_START
from turnout.functions.clock import ingest_ms
from turnout.plans.ingest.archive import replay
from turnout.plans.ingest.facts import flatten, load_archive
from turnout.plans.reports.definitions import ACTIVITY_REPORT
from turnout.plans.serving.lookups import run_lookup
from turnout.plans.serving.tables import EVENTS_BY_ID, ServingStore, load_stored_tables
from turnout.schemas import (
    ACTIVITY_SCHEMA,
    ARRIVAL_ORDER,
    FEED_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    PLACE_NAME_SCHEMA,
    POSITION_COLUMNS,
)
from turnout.session import setting
from turnout.sources.activity import (
    read_activity_csv,
    stream_activity_csv,
    write_activity_csv,
)
from turnout.sources.dataset import TABLE_SCHEMAS, load, load_stream, table_path
from turnout.sources.feed import NumberedFeed, TextFeed
from turnout.sources.log import FileLog
from turnout.statements import load_sql
from turnout.streaming import first_seen
from turnout.streaming.end_to_end import Deployment
from turnout.streaming.headcounts import Headcounts, track_headcounts
from turnout.streaming.ingest import publish_feed, stage_activity, tail_log
from turnout.streaming.reports import publish_bursts, publish_report
from turnout.streaming.runner import foreach_batch_writer, run_streams
from turnout.streaming.serving import maintain_serving_tables


@pytest.fixture
def path(tmp_path):
    return lambda name: str(tmp_path / name)


@pytest.fixture
def arrivals(odd, tmp_path):
    """Return a function that writes an edge-case table in three batches, yielding after each."""

    def write_batches(table_name, sort_columns):
        arrow_table = pq.read_table(table_path(odd, table_name)).sort_by(
            [(column, "ascending") for column in sort_columns]
        )
        batch_size = len(arrow_table) // 3 + 1
        for start in range(0, len(arrow_table), batch_size):
            batch = arrow_table.slice(start, batch_size).to_pylist()
            yield add_stream_file(
                tmp_path / f"{table_name}.parquet", batch, TABLE_SCHEMAS[table_name]
            )

    return write_batches


def test_publish_feed_resumes_without_data_loss_or_duplicates(spark, tmp_path, path):
    log = FileLog(path("log"))
    # Synthetic input with keep-alives, an error page and a truncated line.
    for lines in (['{"a": 1}', "", " ", '{"a": 1}'], [], ["<html>", '{"a": ', "{}"]):
        feed = NumberedFeed(
            add_stream_file(tmp_path / "feed", map(raw_line, lines), FEED_LINE_SCHEMA)
        )
        publish_feed(spark, feed, log, path("quarantine"), path("checkpoint"))
    assert collect_sorted_rows(log.read(spark), "value") == [
        ('{"a": 1}',),
        ('{"a": 1}',),
        ("{}",),
    ]
    quarantined_df = FileLog(path("quarantine")).read(spark)
    assert collect_sorted_rows(quarantined_df, "value") == [
        (" ",),
        ("<html>",),
        ('{"a": ',),
    ]


def test_text_files_are_published_once_regardless_of_age(spark, tmp_path, path):
    (tmp_path / "feed").mkdir()
    log = FileLog(path("log"))
    # Synthetic input with CRLF, LF and CR line endings, a blank line and a truncated line.
    for name, text, mtime in (
        ("new", "{}\r\n\n \r{}\n", 2e9),
        ("old", '{}\n{"a": ', 1e9),
        ("nil", "", 0),
    ):
        (tmp_path / "feed" / name).write_bytes(text.encode())
        os.utime(tmp_path / "feed" / name, (mtime, mtime))
        publish_feed(
            spark, TextFeed(path("feed")), log, path("quarantine"), path("checkpoint")
        )
    assert collect_sorted_rows(log.read(spark), "value") == [("{}",)] * 3
    assert len(set(collect_sorted_rows(log.read(spark), *POSITION_COLUMNS))) == 3
    assert collect_sorted_rows(FileLog(path("quarantine")).read(spark), "value") == [
        (" ",),
        ('{"a": ',),
    ]


def test_tail_log_reads_only_messages_appended_after_consumer_first_starts(
    spark, any_size, tmp_path, path
):
    def consume(consumer):
        tail_log(
            spark, FileLog(path("log")), path(consumer), path(f"{consumer}-checkpoint")
        )
        return collect_sorted_rows(
            FileLog(path(consumer)).read(spark), *POSITION_COLUMNS
        )

    add_stream_file(
        tmp_path / "log", [Rsvp("09:00", offset=10).message()], MESSAGE_SCHEMA
    )
    assert consume("early") == []
    new_messages = [
        Rsvp("07:00", offset=15).message(),
        raw_message(None) | dict(zip(POSITION_COLUMNS, (1, 0))),
    ]
    add_stream_file(tmp_path / "log", new_messages, MESSAGE_SCHEMA, days_old=30)
    assert consume("late") == []
    assert consume("early") == consume("early") == [(0, 15), (1, 0)]


def test_activity_csv_stream_reads_unpartitioned_and_date_partitioned_layouts(
    spark, tmp_path, path
):
    (tmp_path / "csv").mkdir()
    activity_df = create_dataframe(spark, [activity_row()], ACTIVITY_SCHEMA)
    streamed_rows = []
    writer = foreach_batch_writer(
        stream_activity_csv(spark, path("csv")),
        lambda batch_df: streamed_rows.extend(batch_df.collect()),
    )
    for by_day in (False, True):
        write_activity_csv(activity_df, path(f"csv/{by_day}"), by_day=by_day)
        run_streams({path("checkpoint"): writer})
    assert streamed_rows == activity_df.collect() * 2


def test_staging_resumes_and_keeps_earlier_files(spark, odd, arrivals, path):
    for log_dir in arrivals("rsvp_log", ARRIVAL_ORDER):
        stage_activity(
            spark, FileLog(log_dir), path("csv"), path("quarantine"), path("checkpoint")
        )
    staged_df = read_activity_csv(spark, path("csv"))
    _assert_matches_sql(staged_df, "stage_activity_csv", odd)
    quarantined_df = FileLog(path("quarantine")).read(spark)
    assert (
        staged_df.count() + quarantined_df.count()
        == FileLog(log_dir).read(spark).count()
    )


def test_loading_resumes_after_failure_between_table_writes(spark, odd, arrivals, path):
    *_, log_dir = arrivals("rsvp_log", ARRIVAL_ORDER)
    log = FileLog(log_dir, files_per_batch=1)
    store = ServingStore(spark, path("tables"))
    with stopping_at("groups_by_city"):
        maintain_serving_tables(spark, log, store.root, path("checkpoint"))
    assert [name for name, df in store.read().items() if df.isEmpty()] == [
        "groups_by_city"
    ]

    maintain_serving_tables(spark, log, store.root, path("checkpoint"))
    store.compact()
    maintain_serving_tables(
        spark, FileLog(log_dir), store.root, path("checkpoint-of-a-replay")
    )
    _assert_matches_sql(store.all_rows(), "rebuild_serving_tables", odd)
    _assert_matches_sql(store.refused().read(), "rejected_rows", odd)


@pytest.fixture
def unsorted_log(arrivals):
    """Return the edge-case log as three single-file batches, each spanning the full time range."""
    *_, log_dir = arrivals("rsvp_log", ["value"])
    return FileLog(log_dir, files_per_batch=1)


def test_full_rebuild_is_independent_of_batching(
    spark, any_size, odd, unsorted_log, path
):
    store = ServingStore(spark, path("tables"))
    log = FileLog(unsorted_log.path, bytes_per_batch=1)
    maintain_serving_tables(spark, log, store.root, path("checkpoint"))
    assert store.table(EVENTS_BY_ID).version() == 3
    _assert_matches_sql(store.all_rows(), "rebuild_serving_tables", odd)


def test_incremental_load_is_independent_of_batching(spark, odd, unsorted_log, path):
    store = ServingStore(spark, path("tables"))
    store.adopt(load_stored_tables(spark, odd))
    with never_reading(store.root):
        maintain_serving_tables(
            spark, unsorted_log, store.root, path("checkpoint"), LOADER_START
        )
    _assert_matches_sql(store.all_rows(), "load_serving_tables", odd)


def test_announcements_are_independent_of_batching(spark, odd, unsorted_log, path):
    known_events_df = load(spark, odd, "stored_events")
    countries_df = load(spark, odd, "country_names")
    first_seen.announce_new_events(
        unsorted_log, known_events_df, countries_df, path("new"), path("checkpoint")
    )
    _assert_matches_sql(
        first_seen.announcements(spark, path("new")).read(), "stream_new_events", odd
    )


def test_deduplication_is_independent_of_batching(
    spark, any_size, odd, unsorted_log, path
):
    first_seen.deduplicate_messages(
        spark, unsorted_log, path("clean"), path("checkpoint")
    )
    deduplicated_df = first_seen.clean_log(spark, path("clean")).read()
    result_df = deduplicated_df.select(
        *POSITION_COLUMNS, ingest_ms(), "rsvp_id", "mtime", "response"
    )
    _assert_matches_sql(result_df, "stream_drop_resent_rsvps", odd)


def test_loading_replayed_archive_is_independent_of_batching(spark, sample, path):
    replay(load_archive(spark, sample).repartition(3), FileLog(path("log")))
    for root, files_per_batch in (("once", None), ("stepwise", 1)):
        log = FileLog(path("log"), files_per_batch)
        maintain_serving_tables(spark, log, path(root), path(f"{root}-checkpoint"))
    single_batch_df, multi_batch_df = (
        ServingStore(spark, path(root)).all_rows() for root in ("once", "stepwise")
    )
    assert collect_sorted_rows(single_batch_df) == collect_sorted_rows(multi_batch_df)


def test_batch_writes_only_new_keys(spark, tmp_path, path):
    for rsvps in (
        RSVPS,
        [Rsvp("11:00", "new"), replace(RSVPS[0], at="11:00", partition=1)],
    ):
        log = FileLog(
            add_stream_file(
                tmp_path / "log", [rsvp.message() for rsvp in rsvps], MESSAGE_SCHEMA
            )
        )
        maintain_serving_tables(spark, log, path("tables"), path("checkpoint"))
    events_table = ServingStore(spark, path("tables")).table(EVENTS_BY_ID)
    assert collect_sorted_rows(events_table.changes_since(1), "event_id") == [("new",)]


@pytest.mark.parametrize(("adaptive", "n_files"), [("true", 1), ("false", 8)])
def test_small_batch_write_respects_caller_aqe_setting(
    spark, tmp_path, path, adaptive, n_files
):
    messages = [Rsvp("11:00", f"event {n}", partition=n).message() for n in range(100)]
    log = FileLog(add_stream_file(tmp_path / "log", messages, MESSAGE_SCHEMA))
    with setting(spark, "spark.sql.adaptive.enabled", adaptive):
        maintain_serving_tables(spark, log, path("tables"), path("checkpoint"))
    assert len(list(tmp_path.glob(f"tables/{EVENTS_BY_ID.name}/*/part-*"))) == n_files


def test_report_pipeline_prunes_activity_date_partitions(spark, tmp_path, path):
    feed_dir = add_stream_file(
        tmp_path / "feed",
        [Rsvp("2023-12-31 08:00").line(), Rsvp().line()],
        FEED_LINE_SCHEMA,
    )
    deployment = Deployment(spark, NumberedFeed(feed_dir), path("root"))
    report_rows = collect_sorted_rows(deployment.update_reports(RUN_AT))
    with never_reading(path("root/activity/ingest_date=2023-12-31")):
        assert collect_sorted_rows(deployment.update_reports(RUN_AT)) == report_rows


def test_report_and_serving_pipelines_consume_shared_log_independently(
    spark, tmp_path, path
):
    feed_dir = add_stream_file(
        tmp_path / "feed", [rsvp.line() for rsvp in RSVPS[:4]], FEED_LINE_SCHEMA
    )
    deployment = Deployment(spark, NumberedFeed(feed_dir), path("root"))

    def refresh_activity_report():
        reports_df = deployment.update_reports(RUN_AT)
        return collect_sorted_rows(
            reports_df.filter("report = 'query1'"), "entry_key", "n"
        )

    assert refresh_activity_report() == [("us", 2)]
    add_stream_file(
        tmp_path / "feed", [rsvp.line() for rsvp in RSVPS[4:]], FEED_LINE_SCHEMA
    )
    store = deployment.update_tables()
    assert collect_sorted_rows(
        run_lookup(store, "events_by_group", 2), "event_name"
    ) == [("Demo",), ("Talk",)]
    assert refresh_activity_report() == [("ca", 1), ("us", 4), ("xk", 1)]


def test_window_accepts_late_rows_until_one_hour_watermark_passes(
    spark, tmp_path, path
):
    def ingest_and_get_closed_windows(*timestamps):
        add_stream_file(
            tmp_path / "staged_activity.parquet",
            map(activity_row, timestamps),
            ACTIVITY_SCHEMA,
        )
        activity_df = load_stream(spark, path(""), "staged_activity")
        return collect_sorted_rows(
            publish_report(
                ACTIVITY_REPORT, activity_df, path("table"), path("checkpoint")
            )
        )

    assert ingest_and_get_closed_windows("08:30", "09:59:59.999") == []
    assert ingest_and_get_closed_windows("08:59:59.999", "10:00") == [
        (parse_epoch_ms("09:00"), "us", 2)
    ]


def test_late_row_merges_two_session_windows(spark, tmp_path, path):
    def ingest_and_get_closed_windows(*timestamps):
        add_stream_file(
            tmp_path / "staged_activity.parquet",
            map(activity_row, timestamps),
            ACTIVITY_SCHEMA,
        )
        activity_df = load_stream(spark, path(""), "staged_activity")
        return collect_sorted_rows(
            publish_bursts(activity_df, path("table"), path("checkpoint"))
        )

    assert ingest_and_get_closed_windows("08:00", "08:20", "09:09") == []
    assert ingest_and_get_closed_windows("08:10", "09:30") == []
    assert ingest_and_get_closed_windows("08:30", "09:40") == []
    assert ingest_and_get_closed_windows("09:40:00.001") == [
        ("e1", parse_epoch_ms("08:00"), parse_epoch_ms("08:30"), 4)
    ]


def test_event_is_announced_once_even_after_long_inactivity(spark, tmp_path, path):
    known_events_df = create_dataframe(spark, [("old",)], "event_id string")
    countries_df = create_dataframe(spark, [("US", "United States")], PLACE_NAME_SCHEMA)
    for rsvps in (
        [
            Rsvp("09:00", "e1", "second"),
            Rsvp("08:00", "e1", "first"),
            Rsvp("08:00", "old"),
        ],
        [
            Rsvp("2025-01-01 08:00", "e1", "third"),
            Rsvp("10:00", "e2", None, country="xk"),
        ],
    ):
        log = FileLog(
            add_stream_file(
                tmp_path / "log", [rsvp.message() for rsvp in rsvps], MESSAGE_SCHEMA
            )
        )
        first_seen.announce_new_events(
            log, known_events_df, countries_df, path("table"), path("checkpoint")
        )
    announcements_df = first_seen.announcements(spark, path("table")).read()
    assert collect_sorted_rows(
        announcements_df, "event_id", "event_name", "country_name"
    ) == [
        ("e1", "first", "United States"),
        ("e2", None, "xk"),
    ]


def test_deduplication_works_across_restarts_and_is_idempotent(spark, tmp_path, path):
    rsvp_with_id = Rsvp(rsvp_id=1, mtime=5, response=None)
    rsvp_without_id = Rsvp(mtime=5)
    updates = [
        Rsvp(rsvp_id=1, mtime=5, response="no"),
        Rsvp(rsvp_id=1, mtime=6, response=None),
    ]
    resends = [
        replace(rsvp, at="2025-01-01 08:00", partition=1)
        for rsvp in (rsvp_with_id, rsvp_without_id)
    ]
    for rsvps in ([rsvp_with_id, rsvp_without_id], updates + resends):
        messages = [rsvp.message() for rsvp in rsvps] + [raw_message("")]
        log = FileLog(add_stream_file(tmp_path / "log", messages, MESSAGE_SCHEMA))
        first_seen.deduplicate_messages(spark, log, path("once"), path("checkpoint"))
    deduplicated_log = first_seen.open_clean_log(spark, path("once"))
    first_seen.deduplicate_messages(
        spark, deduplicated_log, path("twice"), path("second-checkpoint")
    )

    expected = [
        rsvp.message() for rsvp in (rsvp_with_id, rsvp_without_id, resends[1], *updates)
    ]
    second_pass_df = first_seen.open_clean_log(spark, path("twice")).read(spark)
    assert (
        collect_sorted_rows(second_pass_df)
        == collect_sorted_rows(deduplicated_log.read(spark))
        == collect_sorted_rows(create_dataframe(spark, expected, MESSAGE_SCHEMA))
    )


def test_headcounts_handle_out_of_order_rsvps_and_recover_from_failures(
    spark, odd, arrivals, path
):
    for _ in arrivals("rsvps", ["log_offset"]):
        rsvps_df = load_stream(spark, path(""), "rsvps").withColumnRenamed(
            "host_group", "group"
        )
        with stopping_at("answers"):
            track_headcounts(flatten(rsvps_df), path("root"), path("checkpoint"))
        Headcounts(spark, path("root")).compact()
        track_headcounts(flatten(rsvps_df), path("root"), path("checkpoint"))
    _assert_matches_sql(
        Headcounts(spark, path("root")).read(), "stream_event_headcounts", odd
    )


def test_query_failure_stops_concurrent_queries(spark, tmp_path, path):
    messages_df = FileLog(
        add_stream_file(tmp_path / "log", [Rsvp().message()], MESSAGE_SCHEMA)
    ).stream(spark)
    writers = {
        path("healthy"): foreach_batch_writer(
            messages_df, lambda batch_df: batch_df.count()
        ),
        path("failing"): foreach_batch_writer(
            messages_df, lambda batch_df: batch_df.select("no_such_column")
        ),
    }
    with pytest.raises(StreamingQueryException, match="no_such_column"):
        run_streams(writers, every="1 second")
    assert not spark.streams.active


def _assert_matches_sql(result_df, query_name, data_dir):
    assert_same_rows(
        collect_sorted_rows(result_df), run_sql(load_sql(query_name), data_dir)[1]
    )
