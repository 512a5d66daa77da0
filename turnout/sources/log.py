"""The message log between the feed and its consumers: Parquet files or a Kafka topic.

A consumer starts at ``"earliest"``, at ``"latest"``, or at a given timestamp. The start position
applies only to the first run; later runs resume from the checkpoint.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from turnout.functions.clock import epoch_ms, timestamp_literal
from turnout.operators.skew import skew_safe_join
from turnout.schemas import LONG, MESSAGE_SCHEMA, struct_of
from turnout.sources import files

StartPosition = Literal["earliest", "latest"] | datetime

# A consumer's last offset in each log partition.
OFFSETS_SCHEMA = struct_of(log_partition=LONG, last_offset=LONG)

_START_TIME_SCHEMA = struct_of(start_ms=LONG)

# Process a backlog in micro-batches of about this many bytes, so a restart loses little work.
BATCH_BYTES = 64 << 30


@dataclass(frozen=True)
class FileLog:
    """An append-only message log stored as a directory of Parquet files.

    Messages within a file may be in any order. A micro-batch is limited by ``files_per_batch`` if
    set, otherwise by ``bytes_per_batch``. With neither, it reads all pending files.
    """

    path: str
    files_per_batch: int | None = None
    bytes_per_batch: int | None = BATCH_BYTES

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all existing messages as a batch."""
        return (
            spark.read.schema(MESSAGE_SCHEMA)
            .parquet(self.path)
            .select(*MESSAGE_SCHEMA.names)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        reader = spark.readStream.format("parquet").schema(MESSAGE_SCHEMA)
        if self.bytes_per_batch and not self.files_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        return files.stream(spark, reader, self.path, self.files_per_batch).select(
            *MESSAGE_SCHEMA.names
        )

    def stream_from(
        self, spark: SparkSession, start: StartPosition, checkpoint: str
    ) -> DataFrame:
        """Stream messages from the start position of the first run that used ``checkpoint``.

        ``"latest"`` is persisted as each partition's last offset rather than as a timestamp, so
        a message appended later with an older timestamp is still delivered.
        """
        offsets_path, time_path = (
            files.join(checkpoint, f"start_{suffix}")
            for suffix in ("offsets", "moment")
        )
        has_run = files.exists(spark, files.join(checkpoint, "metadata"))
        if not (
            has_run
            or files.is_complete(spark, offsets_path)
            or files.is_complete(spark, time_path)
        ):
            if start == "latest":
                _save_position(get_last_offsets(self.read(spark)), offsets_path)
            elif start != "earliest":
                _save_position(
                    spark.range(1).select(lit(epoch_ms(start)).alias("start_ms")),
                    time_path,
                )

        messages = self.stream(spark)
        if files.is_complete(spark, offsets_path):
            return filter_after_offsets(
                messages, spark.read.schema(OFFSETS_SCHEMA).json(offsets_path)
            )
        if files.is_complete(spark, time_path):
            start_ms = (
                spark.read.schema(_START_TIME_SCHEMA).json(time_path).first().start_ms
            )
            return messages.filter(col("ingest_ts") >= timestamp_literal(start_ms))
        return messages

    def publish(self, messages: DataFrame) -> None:
        """Write a batch of messages to a log that does not exist yet."""
        messages.select(*MESSAGE_SCHEMA.names).write.parquet(self.path)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each message exactly once."""
        writer = messages.select(*MESSAGE_SCHEMA.names).writeStream
        return writer.format("parquet").option("path", self.path)


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka topic of unkeyed UTF-8 messages. Requires Spark's Kafka connector on the classpath.

    The broker assigns positions, and Spark's Kafka sink delivers at least once. ``options`` are
    passed through to the connector, for example to configure security or limit the batch size.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all existing messages as a batch."""
        reader = spark.read.format("kafka").options(**self.read_options("earliest"))
        return from_kafka(reader.load())

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        return self.stream_from(spark, "earliest")

    def stream_from(
        self, spark: SparkSession, start: StartPosition, checkpoint: str = ""
    ) -> DataFrame:
        """Stream messages from ``start``. The connector checkpoints that position itself."""
        reader = spark.readStream.format("kafka").options(**self.read_options(start))
        return from_kafka(reader.load())

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages to the topic."""
        to_kafka(messages).write.format("kafka").options(**self.write_options()).save()

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes each message to the topic."""
        return (
            to_kafka(messages)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )

    def read_options(self, start: StartPosition) -> dict[str, str]:
        """Return the connector options for a reader whose initial position is ``start``."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            **self.options,
        }
        if isinstance(start, str):
            return options | {"startingOffsets": start}
        return options | {
            "startingTimestamp": str(epoch_ms(start)),
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def write_options(self) -> dict[str, str]:
        """Return the connector options for a writer."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }


Log = FileLog | KafkaLog


def open_log(location: str, files_per_batch: int | None = None) -> Log:
    """Open the log in a directory or at ``kafka://host:port,host:port/topic?option=value``."""
    if not location.startswith("kafka://"):
        return FileLog(location, files_per_batch)
    url = urlsplit(location)
    topic = url.path.strip("/")
    if not url.netloc or not topic:
        raise ValueError(
            f"expected kafka://host:port/topic, got {location.partition('?')[0]!r}"
        )
    if files_per_batch:
        raise ValueError(
            "a topic has no files; limit its batches with ?maxOffsetsPerTrigger="
        )
    return KafkaLog(url.netloc, topic, dict(parse_qsl(url.query)))


def get_last_offsets(messages: DataFrame) -> DataFrame:
    """Return the highest offset of each ``log_partition`` as ``last_offset``."""
    return messages.groupBy("log_partition").agg(
        F.max("log_offset").alias("last_offset")
    )


def filter_after_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep messages after their partition's ``last_offset``. Unlisted partitions are kept whole."""
    last_offset = col("last_offset")
    joined_df = skew_safe_join(messages, offsets, ["log_partition"], "left")
    return joined_df.filter(
        last_offset.isNull() | (col("log_offset") > last_offset)
    ).select(*messages.columns)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to log messages."""
    return records.select(
        col("partition").cast("long").alias("log_partition"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("ingest_ts"),
        col("value").cast("string").alias("value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert log messages to Kafka sink records."""
    return messages.select(
        col("value").cast("binary").alias("value"), col("ingest_ts").alias("timestamp")
    )


def _save_position(position: DataFrame, path: str) -> None:
    files.with_success_marker(position.hint("rebalance").write).mode("overwrite").json(
        path
    )
