"""Readers for a data directory, which has one ``<table>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from turnout import schemas
from turnout.sources import files

TABLE_SCHEMAS = {
    "feed_lines": schemas.FEED_LINE_SCHEMA,
    "rsvp_log": schemas.MESSAGE_SCHEMA,
    "rsvp_log_later": schemas.MESSAGE_SCHEMA,
    "rsvps": schemas.ARCHIVE_SCHEMA,
    "staged_activity": schemas.ACTIVITY_SCHEMA,
    "stored_cities": schemas.CITY_SCHEMA,
    "stored_events": schemas.EVENT_SCHEMA,
    "stored_city_groups": schemas.CITY_GROUP_SCHEMA,
    "stored_group_events": schemas.GROUP_EVENT_SCHEMA,
    "lookup_requests": schemas.LOOKUP_REQUEST_SCHEMA,
    "report_lines": schemas.REPORT_LINE_SCHEMA,
    "country_names": schemas.PLACE_NAME_SCHEMA,
    "state_names": schemas.PLACE_NAME_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return files.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    reader = spark.readStream.format("parquet").schema(TABLE_SCHEMAS[name])
    return files.stream(spark, reader, table_path(data_dir, name))
