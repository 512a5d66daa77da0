"""Readers for the raw feed files written by a collector.

Both feed formats return their lines in the log message schema and drop empty keep-alive lines.
A line's position is derived from the feed alone, so no global counter is needed.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, xxhash64
from pyspark.sql.types import StructType

from turnout.functions.text import is_non_empty
from turnout.schemas import FEED_LINE_SCHEMA, MESSAGE_SCHEMA, STRING, struct_of
from turnout.sources import files


@dataclass(frozen=True)
class Feed(ABC):
    """Base class for reading the feed from a landing directory."""

    path: str
    files_per_batch: int | None = None

    file_format: ClassVar[str]
    schema: ClassVar[StructType]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the existing feed lines as a batch of log messages."""
        return self._messages(spark.read.load(self.path, self.file_format, self.schema))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and newly arriving feed lines as log messages."""
        reader = spark.readStream.format(self.file_format).schema(self.schema)
        return self._messages(
            files.stream(spark, reader, self.path, self.files_per_batch)
        )

    @abstractmethod
    def _messages(self, lines: DataFrame) -> DataFrame:
        """Convert non-empty lines to log messages with a position and ingest timestamp."""


class NumberedFeed(Feed):
    """Parquet files of ``line_id``, ``received_ts`` and ``line_text``. The id is the offset."""

    file_format = "parquet"
    schema = FEED_LINE_SCHEMA

    def _messages(self, lines: DataFrame) -> DataFrame:
        return lines.filter(is_non_empty("line_text")).select(
            lit(0).cast("long").alias("log_partition"),
            col("line_id").alias("log_offset"),
            col("received_ts").alias("ingest_ts"),
            col("line_text").alias("value"),
        )


class TextFeed(Feed):
    """UTF-8 JSON Lines files, with the file modification time as the ingest timestamp.

    Each file is its own log partition, and a large file is read in blocks by multiple tasks. A
    line's offset is its block's starting byte plus its index within the block, so offsets are
    unique and monotonically increasing within a file.
    """

    file_format = "text"
    schema = struct_of(value=STRING)

    def _messages(self, lines: DataFrame) -> DataFrame:
        # Spark's built-in row numbering functions are not supported on streams.
        def assign_offsets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            last_block, next_index = None, 0
            for batch in batches:
                file_ids = batch["log_partition"].to_numpy()
                starts = batch["log_offset"].to_numpy()
                row_ids = np.arange(len(batch))
                is_new_block = np.append(
                    False, (file_ids[1:] != file_ids[:-1]) | (starts[1:] != starts[:-1])
                )
                carry = next_index if (file_ids[0], starts[0]) == last_block else 0
                indices = row_ids - np.maximum.accumulate(
                    np.where(is_new_block, row_ids, -carry)
                )
                last_block = (file_ids[-1], starts[-1])
                next_index = indices[-1] + 1
                yield batch.set_column(1, "log_offset", pa.array(starts + indices))

        block_lines_df = lines.filter(is_non_empty("value")).select(
            xxhash64("_metadata.file_path").alias("log_partition"),
            col("_metadata.file_block_start").alias("log_offset"),
            unix_micros("_metadata.file_modification_time").alias("landed_us"),
            # Cast to binary, since a corrupt line may not be valid UTF-8.
            col("value").cast("binary").alias("line"),
        )
        numbered_df = block_lines_df.mapInArrow(
            assign_offsets, block_lines_df.schema.toNullable()
        )
        return numbered_df.withColumns(
            {
                "ingest_ts": timestamp_micros("landed_us"),
                "value": col("line").cast("string"),
            }
        ).select(*MESSAGE_SCHEMA.names)
