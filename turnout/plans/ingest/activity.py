"""The activity table: one row per RSVP with the six flat columns that the reports need."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name, xxhash64

from turnout.functions.clock import DAY_MS, epoch_ms, ingest_ms, timestamp_literal
from turnout.functions.text import empty_to_null, join_topics, remove_quotes
from turnout.plans.ingest.facts import load_facts
from turnout.schemas import ACTIVITY_SCHEMA
from turnout.sources import files
from turnout.sources.activity import (
    read_activity_csv,
    read_partitioned_activity,
    write_activity_csv,
    write_partitioned_activity,
)
from turnout.sources.dataset import load
from turnout.sources.scratch import cached, scratch_dir

ACTIVITY_FACTS = ("event_id", "group_name", "country", "state", "group_topics")


def build_activity_rows(facts: DataFrame) -> DataFrame:
    """Build one activity row per RSVP regardless of response, removing double quotes from names."""
    return facts.select(
        empty_to_null("event_id").alias("event_id"),
        empty_to_null(remove_quotes("group_name")).alias("group_name"),
        empty_to_null("country").alias("country"),
        empty_to_null("state").alias("state"),
        join_topics("group_topics").alias("topics"),
        ingest_ms().alias("ingest_ms"),
    )


def backfill_activity(
    facts: DataFrame, table_path: str, day: date | None = None
) -> None:
    """Backfill the activity table for all history, or overwrite the partition for one UTC day."""
    if day is not None:
        start_ms = epoch_ms(day)
        ingest_ts = col("ingest_ts")
        facts = facts.filter(
            (ingest_ts >= timestamp_literal(start_ms))
            & (ingest_ts < timestamp_literal(start_ms + DAY_MS))
        )
    write_partitioned_activity(build_activity_rows(facts), table_path)


def import_activity_csv(
    spark: SparkSession,
    csv_path: str,
    table_path: str,
    quarantine_path: str,
    header: bool = False,
) -> None:
    """Import CSV files into the activity table and quarantine rows without an ingest timestamp.

    Both outputs are partitioned by source file. Reimporting a file overwrites only its own rows, so
    imports are idempotent and multiple files can cover the same day.
    """
    activity = read_activity_csv(spark, csv_path, header).select(*ACTIVITY_SCHEMA.names)
    activity_with_source = activity.withColumn("source_file", input_file_name())
    is_malformed = col("ingest_ms").isNull()
    with cached(
        activity_with_source.withColumn("source_id", xxhash64("source_file"))
    ) as parsed_df:
        write_partitioned_activity(
            parsed_df.filter(~is_malformed), table_path, col("source_id")
        )
        files.overwrite_partitions(
            parsed_df.filter(is_malformed), quarantine_path, "source_id"
        )


def backfill_activity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a date-partitioned activity table from the full archive and read it back."""
    table_path = scratch_dir(spark, "activity")
    backfill_activity(load_facts(spark, data_dir), table_path)
    return _cast_date_to_string(read_partitioned_activity(spark, table_path))


def convert_activity_csv(
    spark: SparkSession, data_dir: str, header: bool = False
) -> DataFrame:
    """Export staged activity to CSV, import it into a date-partitioned table and read it back."""
    work_dir = scratch_dir(spark, "converted")
    csv_path, table_path, quarantine_path = (
        files.join(work_dir, name) for name in ("csv", "table", "quarantine")
    )
    write_activity_csv(load(spark, data_dir, "staged_activity"), csv_path, header)
    import_activity_csv(spark, csv_path, table_path, quarantine_path, header)
    return _cast_date_to_string(read_partitioned_activity(spark, table_path))


def _cast_date_to_string(activity: DataFrame) -> DataFrame:
    return activity.withColumn("ingest_date", col("ingest_date").cast("string"))
