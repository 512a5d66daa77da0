"""Extract flat RSVP fact columns from the typed archive or directly from log messages.

Each RSVP embeds a copy of its event and group. Country, state, city and topics always come from
the group, never the venue. String values are not normalized.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from turnout.functions.clock import ingest_ms
from turnout.functions.json_text import with_json_object
from turnout.functions.text import join_list, list_length
from turnout.schemas import ARRIVAL_ORDER, POSITION_COLUMNS, RECORD_SCHEMA, prune_schema
from turnout.sources.dataset import load

FACT_PATHS = {
    "rsvp_id": "rsvp_id",
    "mtime": "mtime",
    "visibility": "visibility",
    "response": "response",
    "guests": "guests",
    "member_id": "member.member_id",
    "member_name": "member.member_name",
    "venue_id": "venue.venue_id",
    "venue_lon": "venue.lon",
    "venue_lat": "venue.lat",
    "event_id": "event.event_id",
    "event_name": "event.event_name",
    "event_time_ms": "event.time",
    "group_id": "group.group_id",
    "group_name": "group.group_name",
    "country": "group.group_country",
    "state": "group.group_state",
    "city": "group.group_city",
    "group_topics": "group.group_topics.topic_name",
}


def load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive as nested records with their log position."""
    return load(spark, data_dir, "rsvps").withColumnRenamed("host_group", "group")


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive as flat facts. Unused nested fields are pruned from the scan."""
    return flatten(load_archive(spark, data_dir))


def flatten(records: DataFrame) -> DataFrame:
    """Flatten each nested record into fact columns. Fields of a missing struct become null."""
    return records.selectExpr(
        *ARRIVAL_ORDER, *(f"{path} AS {name}" for name, path in FACT_PATHS.items())
    )


def parse_facts(messages: DataFrame, *fact_cols: str) -> DataFrame:
    """Add a ``readable`` flag and the requested fact columns to batch or streaming messages.

    Only the requested fields are parsed. Malformed messages are kept with null fact columns.
    """
    schema = prune_schema(RECORD_SCHEMA, [FACT_PATHS[name] for name in fact_cols])
    return with_json_object(messages, "record", col("value"), schema).selectExpr(
        *messages.columns,
        "record IS NOT NULL AS readable",
        *(f"record.{FACT_PATHS[name]} AS {name}" for name in fact_cols),
    )


def parse_valid_facts(messages: DataFrame, *fact_cols: str) -> DataFrame:
    """Parse the requested fact columns, keeping messages that are a single valid JSON object."""
    return parse_facts(messages, *fact_cols).filter("readable").drop("readable")


def event_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived RSVP's event and group columns for downstream tables and reports."""
    return load_facts(spark, data_dir).select(
        *POSITION_COLUMNS,
        ingest_ms().alias("ingest_ms"),
        "event_id",
        "event_name",
        "event_time_ms",
        "group_id",
        "group_name",
        "country",
        "state",
        "city",
        join_list("group_topics").alias("topics"),
        list_length("group_topics").alias("topic_count"),
    )
