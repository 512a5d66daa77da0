"""Test that feeds assign unique offsets and log readers honor their starting position."""

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import (
    Rsvp,
    create_dataframe,
    add_stream_file,
    parse_utc_datetime,
    parse_epoch_ms,
)
from tests.compare import collect_sorted_rows
from turnout.plans.ingest.archive import decode
from turnout.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS
from turnout.session import setting
from turnout.sources.feed import TextFeed
from turnout.sources.log import FileLog, KafkaLog, from_kafka, open_log, to_kafka
from turnout.streaming.runner import run_streams


@pytest.fixture
def append(tmp_path):
    return lambda *rsvps: add_stream_file(
        tmp_path / "log", [rsvp.message() for rsvp in rsvps], MESSAGE_SCHEMA
    )


@pytest.fixture
def follow(spark, tmp_path):
    """Start or resume a log consumer and return all offsets it has consumed so far."""

    def consume(start):
        checkpoint = str(tmp_path / "checkpoint")
        sink = FileLog(str(tmp_path / "seen"))
        messages_df = FileLog(str(tmp_path / "log")).stream_from(
            spark, start, checkpoint
        )
        run_streams({checkpoint: sink.writer(messages_df)})
        return [
            offset for (offset,) in collect_sorted_rows(sink.read(spark), "log_offset")
        ]

    return consume


def test_latest_start_persists_and_accepts_backdated_messages(append, follow):
    append(Rsvp("09:00", offset=10), Rsvp("08:00", partition=1, offset=20))
    assert follow("latest") == []
    append(Rsvp("07:00", offset=11), Rsvp("10:00", partition=2, offset=1))
    assert follow("latest") == [1, 11]


def test_start_timestamp_persists_across_restarts(append, follow):
    append(Rsvp("07:59:59.999999", offset=1), Rsvp("08:00", offset=2))
    assert follow(parse_utc_datetime("08:00")) == [2]
    append(Rsvp("08:30", offset=3))
    assert follow(parse_utc_datetime("09:00")) == [2, 3]


def test_earliest_start_skips_no_messages_on_restart(append, follow):
    append(Rsvp(offset=1))
    assert follow("earliest") == [1]
    append(Rsvp(offset=2))
    assert follow("latest") == [1, 2]


def test_text_feed_assigns_ordered_offsets_across_file_splits(spark, tmp_path):
    # Synthetic data: the last line is not valid UTF-8.
    lines = [b"%d" % (i % 13) for i in range(3000)] + ["é🧶".encode(), b"\xff"]
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "large").write_bytes(b"\n\r\n" + b"\n".join(lines))
    log = FileLog(str(tmp_path / "log"))
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", "1000"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"),
    ):
        messages_df = TextFeed(str(tmp_path / "feed")).stream(spark)
        run_streams({str(tmp_path / "checkpoint"): log.writer(messages_df)})
    stored_rows = collect_sorted_rows(
        log.read(spark).select(*POSITION_COLUMNS, col("value").cast("binary"))
    )
    assert [line for _, _, line in stored_rows] == lines
    assert len({offset for _, offset, _ in stored_rows}) == len(lines)
    assert len(log.read(spark).inputFiles()) > 4


def test_text_feed_decodes_in_batch_mode(spark, tmp_path):
    # Synthetic data: a valid record, a keep-alive and a truncated line.
    (tmp_path / "lines").write_text('{"rsvp_id": 7, "guests": 2}\n\n{"rsvp_id": 8')
    assert collect_sorted_rows(
        decode(TextFeed(str(tmp_path)).read(spark)), "rsvp_id", "guests"
    ) == [(7, 2)]


def test_open_log_parses_path_or_kafka_uri():
    assert open_log("/data/log") == FileLog("/data/log")
    assert open_log("kafka://one:9092,two:9092/rsvps") == KafkaLog(
        "one:9092,two:9092", "rsvps"
    )
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_log("kafka://one:9092")


def test_kafka_start_options():
    log = open_log("kafka://one:9092/rsvps?maxOffsetsPerTrigger=500")
    assert log.read_options("earliest")["maxOffsetsPerTrigger"] == "500"
    assert log.read_options("latest")["startingOffsets"] == "latest"
    assert log.read_options(parse_utc_datetime("08:00"))["startingTimestamp"] == str(
        parse_epoch_ms("08:00")
    )


def test_kafka_records_are_unkeyed_utf8(spark):
    message = Rsvp(partition=3, offset=9).message() | {"value": '{"name": "é🧶"}'}
    messages_df = create_dataframe(spark, [message], MESSAGE_SCHEMA)
    produced_df = to_kafka(messages_df)
    assert produced_df.dtypes == [("value", "binary"), ("timestamp", "timestamp")]
    consumed_df = produced_df.withColumns(
        {"partition": lit(3), "offset": lit(9).cast("long")}
    )
    assert from_kafka(consumed_df).collect() == messages_df.collect()
