"""RSVP volume analyses: location rollups, spikes, cohort retention and popular events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    desc,
    inline,
    lit,
    struct,
    when,
)

from turnout.defaults import AS_OF
from turnout.functions.clock import (
    DAY_MS,
    HOUR_MS,
    epoch_ms,
    floor_to,
    ingest_ms,
    timestamp_literal,
    utc_date,
)
from turnout.functions.text import empty_to_null, is_non_empty
from turnout.operators.keyed import count_distinct_messages, last_by_key, top_n_by_key
from turnout.operators.skew import HotKeys
from turnout.plans.ingest.facts import load_facts
from turnout.schemas import RSVP_ORDER

SPIKE_MIN_ROWS = 5
SPIKE_FACTOR = 3

_LOCATION_COLUMNS = ("country", "state", "city")


def compute_totals_by_location(facts: DataFrame) -> DataFrame:
    """Count rows and exact distinct events, groups and members by city, state, country and overall.

    IDs are deduplicated per city and then repartitioned by ID, so a single task computes all
    rollup levels for each ID. This avoids a separate shuffle per level.
    """
    ids = facts.select(
        *(empty_to_null(name).alias(name) for name in _LOCATION_COLUMNS),
        empty_to_null("event_id").alias("event"),
        col("group_id").cast("string").alias("group"),
        col("member_id").cast("string").alias("member"),
    ).unpivot(list(_LOCATION_COLUMNS), ["event", "group", "member"], "kind", "id")
    city_counts = ids.groupBy("kind", "id", *_LOCATION_COLUMNS).agg(
        count("*").alias("n")
    )

    rollup_levels = [
        struct(
            lit(area).alias("area"),
            *(
                when(lit(i < depth), col(name)).alias(name)
                for i, name in enumerate(_LOCATION_COLUMNS)
            ),
        )
        for depth, area in enumerate(["all", *_LOCATION_COLUMNS])
    ]
    area_counts = (
        city_counts.repartition("kind", "id")
        .select("kind", "id", "n", inline(array(*rollup_levels)))
        .groupBy("kind", "id", "area", *_LOCATION_COLUMNS)
        .agg(F.sum("n").alias("n"))
    )
    # Add a zero-count row so the grand total is present even for empty input.
    zero_row = facts.sparkSession.sql("SELECT 'all' AS area, 'group' AS kind, 0L AS n")
    area_counts = area_counts.unionByName(zero_row, allowMissingColumns=True)
    kind = col("kind")
    return area_counts.groupBy("area", *_LOCATION_COLUMNS).agg(
        F.sum(when(kind == "group", col("n"))).alias("n"),
        *(
            count(when(kind == name, col("id"))).alias(f"{name}_count")
            for name in ("event", "group", "member")
        ),
    )


def count_hourly_messages(facts: DataFrame) -> DataFrame:
    """Count distinct messages as ``n`` per non-empty ``country`` and ``hour_ms``."""
    hourly_facts = facts.filter(is_non_empty("country")).withColumn(
        "hour_ms", floor_to(ingest_ms(), HOUR_MS)
    )
    return count_distinct_messages(hourly_facts, ["country", "hour_ms"])


def find_spikes(facts: DataFrame) -> DataFrame:
    """Find hours in which a country's message count far exceeds its trailing 24-hour mean.

    The first 24 hours of data are excluded because they have no complete baseline.
    """
    first_hour = facts.agg(floor_to(F.min(ingest_ms()), HOUR_MS)).scalar()
    trailing_window = (
        Window.partitionBy("country").orderBy("hour_ms").rangeBetween(-DAY_MS, -HOUR_MS)
    )
    trailing_total = coalesce(F.sum("n").over(trailing_window), lit(0))
    n = col("n")
    return (
        count_hourly_messages(facts)
        .withColumn("before", trailing_total)
        .filter(col("hour_ms") >= first_hour + DAY_MS)
        .filter((n >= SPIKE_MIN_ROWS) & (n * 24 >= SPIKE_FACTOR * col("before")))
        .select("country", "hour_ms", "n", (col("before") / 24).alias("baseline"))
    )


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute daily retention for member cohorts defined by the UTC date first seen."""
    rsvps = facts.select("member_id", utc_date(ingest_ms()).alias("day")).dropna()
    first_day = F.min("day").over(Window.partitionBy("member_id"))
    member_days = HotKeys.of(rsvps, ["member_id"]).group(
        rsvps, lambda df: df.distinct().withColumn("cohort", first_day)
    )
    # Every member is active on their first day, so the maximum daily count is the cohort size.
    active_counts = member_days.groupBy("cohort", "day").agg(
        count("*").alias("active_members")
    )
    cohort_size = F.max("active_members").over(Window.partitionBy("cohort"))
    return active_counts.select(
        col("cohort").cast("string").alias("cohort_date"),
        datediff("day", "cohort").cast("long").alias("days_after"),
        "active_members",
        cohort_size.alias("cohort_size"),
        (col("active_members") / cohort_size).alias("retention"),
    )


def get_top_upcoming_events(
    facts: DataFrame, as_of: datetime, top_n: int = 3
) -> DataFrame:
    """Return each city's top upcoming events by members whose latest RSVP at ``as_of`` is yes."""
    as_of_ms = epoch_ms(as_of)
    snapshot = facts.filter(
        (col("ingest_ts") < timestamp_literal(as_of_ms)) & is_non_empty("event_id")
    )

    details = snapshot.select(
        "event_id", "event_name", "event_time_ms", "city", *RSVP_ORDER
    )
    events = last_by_key(details, ["event_id"], RSVP_ORDER)
    upcoming = events.filter(is_non_empty("city") & (col("event_time_ms") > as_of_ms))

    rsvps = snapshot.filter(col("member_id").isNotNull()).select(
        "event_id", "member_id", (col("response") == "yes").alias("yes"), *RSVP_ORDER
    )
    latest_rsvps = last_by_key(rsvps, ["event_id", "member_id"], RSVP_ORDER)
    yes_counts = (
        latest_rsvps.filter("yes").groupBy("event_id").agg(count("*").alias("going"))
    )

    order_by = [desc("going"), "event_time_ms", "event_id"]
    top_events = top_n_by_key(
        upcoming.join(yes_counts, "event_id"), ["city"], order_by, top_n
    )
    return top_events.select(
        "city", "place", "event_id", "event_name", "event_time_ms", "going"
    )


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count RSVPs, events, groups and members per city, with subtotals and a grand total."""
    return compute_totals_by_location(load_facts(spark, data_dir))


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours in which a country's volume spikes above its trailing 24-hour baseline."""
    return find_spikes(load_facts(spark, data_dir))


def member_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by day for each daily cohort of new members."""
    return compute_cohort_retention(load_facts(spark, data_dir))


def top_upcoming_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each city's three most popular upcoming events at report time."""
    return get_top_upcoming_events(load_facts(spark, data_dir), as_of)
