"""Activity storage: six-column CSV, optionally date-partitioned, and date-partitioned Parquet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from turnout.functions.clock import utc_date
from turnout.functions.text import empty_to_null
from turnout.schemas import ACTIVITY_SCHEMA, DATE, LONG, STRING, struct_of
from turnout.sources import files

TEXT_COLUMNS = [field.name for field in ACTIVITY_SCHEMA if field.dataType == STRING]

# A CSV file with quoted newlines is not splittable, so read parallelism depends on the file count.
ROWS_PER_CSV_FILE = 500_000

# Minimal quoting with doubled quotes, and no trimming. The line separator is fixed because
# auto-detection would rewrite carriage returns inside names. charToEscapeQuoteEscaping is set
# because its default, NUL, would be dropped from the text.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The writer quotes a line's first field if it begins with the comment character. That keeps a
# reader from mistaking data at the start of a file for a byte order mark.
_CSV_WRITE_OPTIONS = _CSV_OPTIONS | {
    "comment": "\N{BYTE ORDER MARK}",
    "emptyValue": "",
    "maxRecordsPerFile": str(ROWS_PER_CSV_FILE),
}
_CSV_READ_OPTIONS = _CSV_OPTIONS | {"multiLine": "true"}
_CSV_SCHEMA = struct_of(**dict.fromkeys(ACTIVITY_SCHEMA.names, STRING))


def write_activity_csv(
    activity: DataFrame, path: str, header: bool = False, by_day: bool = False
) -> None:
    """Write activity rows as CSV to a new directory, optionally partitioned by UTC date."""
    df = activity.select(*ACTIVITY_SCHEMA.names)
    writer = (
        _with_ingest_date(df).write.partitionBy("ingest_date") if by_day else df.write
    )
    writer.options(header=header, **_CSV_WRITE_OPTIONS).csv(path)


def activity_csv_writer(activity: DataFrame, path: str) -> DataStreamWriter:
    """Return an exactly-once stream writer that appends headerless CSV partitioned by date."""
    writer = (
        _with_ingest_date(activity).writeStream.format("csv").partitionBy("ingest_date")
    )
    return writer.options(path=path, **_CSV_WRITE_OPTIONS)


def read_activity_csv(
    spark: SparkSession, path: str, header: bool = False
) -> DataFrame:
    """Read activity CSV. Empty strings, missing columns and malformed timestamps become null.

    Date-partitioned input also provides ``ingest_date``, which reports use for partition pruning.
    """
    return _cast_csv_columns(
        spark.read.schema(_CSV_SCHEMA)
        .options(header=header, **_CSV_READ_OPTIONS)
        .csv(path)
    )


def stream_activity_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless activity CSV as a stream.

    Each micro-batch reads all pending files. Files written together are not ordered by time, so
    reading only some would advance the watermark past rows in the others.
    """
    reader = (
        spark.readStream.format("csv").schema(_CSV_SCHEMA).options(**_CSV_READ_OPTIONS)
    )
    return _cast_csv_columns(
        files.stream(spark, reader.option("recursiveFileLookup", True), path)
    )


def write_partitioned_activity(
    activity: DataFrame, path: str, source: Column | int = 0
) -> None:
    """Write rows partitioned by UTC date and ``source``, overwriting only those partitions.

    Rows are not repartitioned by date first, since that would send a whole day to one task.
    """
    df = _with_ingest_date(activity, lit(source).alias("source_id"))
    files.overwrite_partitions(df, path, "ingest_date", "source_id")


def read_partitioned_activity(spark: SparkSession, path: str) -> DataFrame:
    """Read the date-partitioned table. Reports use ``ingest_date`` for partition pruning."""
    schema = struct_of(ACTIVITY_SCHEMA, ingest_date=DATE, source_id=LONG)
    return spark.read.schema(schema).parquet(path).drop("source_id")


def _with_ingest_date(activity: DataFrame, *extra_columns: Column) -> DataFrame:
    return activity.select(
        *ACTIVITY_SCHEMA.names,
        utc_date(col("ingest_ms")).alias("ingest_date"),
        *extra_columns,
    )


def _cast_csv_columns(raw_df: DataFrame) -> DataFrame:
    # The cast also drops the trailing carriage return left by CRLF line endings.
    return raw_df.select(
        *(empty_to_null(name).alias(name) for name in TEXT_COLUMNS),
        col("ingest_ms").try_cast("long").alias("ingest_ms"),
        *(col(name).cast(DATE) for name in raw_df.columns if name == "ingest_date"),
    )
