"""Change history of RSVPs, groups and events, which first-write-wins tables do not capture.

Changes are ordered by the RSVP's modification time, ``mtime``, so late arrivals sort correctly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_distinct, lower, max_by, struct

from turnout.functions.text import is_non_empty
from turnout.operators.sequences import runs
from turnout.operators.skew import HotKeys
from turnout.plans.ingest.facts import load_facts
from turnout.schemas import RSVP_ORDER
from turnout.sources.scratch import scratch_dir


def get_latest_rsvps(facts: DataFrame) -> DataFrame:
    """Return each RSVP's latest version, version count and whether it has been both yes and no."""
    payload = struct("member_id", "event_id", "group_id", "response", "guests", "mtime")
    has_yes, has_no = (
        bool_or(col("response").eqNullSafe(response)) for response in ("yes", "no")
    )

    def aggregate_versions(versions: DataFrame) -> DataFrame:
        return versions.groupBy("rsvp_id").agg(
            max_by(payload, struct(*RSVP_ORDER)).alias("latest"),
            count_distinct("mtime").alias("versions"),
            (has_yes & has_no).alias("changed_mind"),
        )

    valid_facts = facts.filter(col("rsvp_id").isNotNull())
    latest_rsvps = HotKeys.of(valid_facts, ["rsvp_id"]).group(
        valid_facts, aggregate_versions
    )
    return latest_rsvps.select("rsvp_id", "latest.*", "versions", "changed_mind")


def build_group_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each group's name and location, with validity intervals."""
    valid_facts = facts.filter(
        is_non_empty("group_name") & is_non_empty("city") & is_non_empty("country")
    ).dropna(subset=["group_id", "mtime"])
    profile = struct("group_name", "city", lower("country").alias("country"))
    profiles = valid_facts.select("group_id", *RSVP_ORDER, profile.alias("profile"))
    versions = runs(profiles, ["group_id"], RSVP_ORDER, "profile").select(
        "group_id",
        col("position").alias("version"),
        "profile.*",
        col("mtime").alias("valid_from_ms"),
    )
    end_times = versions.select(
        "group_id",
        (col("version") - 1).alias("version"),
        col("valid_from_ms").alias("valid_to_ms"),
    )
    return versions.join(end_times, ["group_id", "version"], "left")


def write_group_history(facts: DataFrame, path: str) -> DataFrame:
    """Write the group history table to a new directory, then read it back and return it."""
    versions = build_group_history(facts)
    versions.write.parquet(path)
    return facts.sparkSession.read.schema(versions.schema).parquet(path)


def find_start_time_changes(facts: DataFrame) -> DataFrame:
    """Return start time changes, numbered per event, including reverts to a previous value."""
    valid_facts = facts.filter(is_non_empty("event_id")).dropna(
        subset=["mtime", "event_time_ms"]
    )
    start_times = valid_facts.select("event_id", *RSVP_ORDER, "event_time_ms")
    schedules = runs(start_times, ["event_id"], RSVP_ORDER, "event_time_ms")
    return schedules.filter(col("position") > 1).select(
        "event_id",
        (col("position") - 1).alias("change_no"),
        col("mtime").alias("seen_ms"),
        col("previous_event_time_ms").alias("old_time_ms"),
        col("event_time_ms").alias("new_time_ms"),
    )


def current_rsvps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive's updated and resent RSVPs, keeping the latest version of each."""
    return get_latest_rsvps(load_facts(spark, data_dir))


def group_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the versioned history of group names and locations."""
    return write_group_history(
        load_facts(spark, data_dir), scratch_dir(spark, "group-history")
    )


def event_reschedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event start time change in the archive."""
    return find_start_time_changes(load_facts(spark, data_dir))
