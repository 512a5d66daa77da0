"""Serving table audits for cross-table consistency and lookup quality."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    struct,
    unix_millis,
    when,
)

from turnout.functions.clock import utc_date
from turnout.functions.text import is_non_empty
from turnout.operators.keyed import first_by_key, union_all
from turnout.operators.sequences import with_previous_values
from turnout.operators.skew import skew_safe_join
from turnout.plans.ingest.facts import load_facts, parse_valid_facts
from turnout.plans.serving import lookups
from turnout.plans.serving.tables import (
    ALL_TABLES,
    CITIES_BY_COUNTRY,
    load_stored_tables,
)
from turnout.schemas import ARRIVAL_ORDER, EVENT_SCHEMA, POSITION_COLUMNS
from turnout.sources.dataset import load
from turnout.sources.scratch import materialize


def find_inconsistencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find rows in one serving table that are missing from or differ in another."""
    cities, events, city_groups, group_events = (
        tables[spec.name] for spec in ALL_TABLES
    )
    details = struct(*(name for name in EVENT_SCHEMA.names if name != "event_id"))
    null_group_events = events.withColumn("group_id", lit(None).cast("long"))

    def build_findings(df: DataFrame, problem: Column) -> DataFrame:
        return df.select(problem.alias("problem"), "event_id", "group_id")

    def find_orphans(
        df: DataFrame, reference_df: DataFrame, keys: list[str], problem: str
    ) -> DataFrame:
        df = df.select(*dict.fromkeys(["event_id", "group_id", *keys]))
        unmatched_df = skew_safe_join(df, reference_df.select(*keys), keys, "left_anti")
        return build_findings(unmatched_df, lit(problem))

    details_by_id = events.select("event_id", details.alias("by_id"))
    joined_df = skew_safe_join(group_events, details_by_id, ["event_id"], "left")
    mismatch_type = when(col("by_id").isNull(), "not_in_events_by_id").otherwise(
        "details_differ"
    )
    group_event_ids = group_events.select("event_id").distinct()
    events_with_location = null_group_events.filter(
        is_non_empty("country") & is_non_empty("city")
    )
    group_events_with_city = group_events.filter(is_non_empty("city"))
    return union_all(
        [
            build_findings(
                joined_df.filter(~details.eqNullSafe(col("by_id"))), mismatch_type
            ),
            find_orphans(
                null_group_events,
                group_event_ids,
                ["event_id"],
                "not_in_events_by_group",
            ),
            find_orphans(
                events_with_location, cities, ["country", "city"], "city_not_listed"
            ),
            find_orphans(
                group_events_with_city,
                city_groups,
                ["city", "group_id"],
                "group_not_listed",
            ),
        ]
    )


def compute_miss_rates(
    requests: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute lookup miss rates and response sizes per route and UTC day.

    Both sides are pre-aggregated by argument, so a frequent argument does not skew the join.
    """
    countries = lookups.list_countries(tables[CITIES_BY_COUNTRY.name])
    response_dfs = [countries.select(lit(lookups.COUNTRIES_ROUTE), lit(""))]
    argument = when(col("route") == lookups.COUNTRIES_ROUTE, "")
    for route, lookup in lookups.LOOKUPS.items():
        key = col(lookup.key).cast("string")
        response_dfs.append(tables[lookup.table.name].select(lit(route), key))
        argument = argument.when(
            col("route") == route, col(lookup.argument).cast("string")
        )

    responses = union_all(df.toDF("route", "argument") for df in response_dfs)
    response_sizes = responses.groupBy("route", "argument").agg(
        count("*").alias("size")
    )
    day = utc_date(unix_millis("requested_ts"))
    request_counts = (
        requests.filter(col("route").isin(*lookups.ROUTES))
        .groupBy("route", argument.alias("argument"), day.alias("day"))
        .agg(count("*").alias("calls"))
    )
    response_size = coalesce("size", lit(0))
    misses = F.sum(when(response_size == 0, col("calls")).otherwise(0))
    return (
        request_counts.join(response_sizes, ["route", "argument"], "left")
        .groupBy("route", col("day").cast("string").alias("request_date"))
        .agg(
            F.sum("calls").alias("requests"),
            misses.alias("misses"),
            (misses / F.sum("calls")).alias("miss_rate"),
            F.sum(response_size * col("calls")).alias("rows_served"),
            F.max(response_size).alias("largest_answer"),
        )
    )


def replay_event_lookups(
    requests: DataFrame, stored_events: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return each event lookup's status, served name, and the event's name as of request time.

    Requests and messages are unioned into one timeline per event, so the cost of a hot event is the
    sum of their counts rather than the product. Each timeline is seeded with the stored event and
    its first record in the full log.
    """
    name_struct = struct("event_name")
    facts = parse_valid_facts(messages, "event_id", "event_name").filter(
        is_non_empty("event_id")
    )
    event_names = materialize(
        facts.select("event_id", "event_name", *ARRIVAL_ORDER), "event-names"
    )
    event_requests = lookups.EVENT_LOOKUP.calls(requests).withColumnRenamed(
        "requested_ts", "ingest_ts"
    )
    timeline = union_all(
        [
            stored_events.select("event_id", name_struct.alias("stored")),
            first_by_key(event_names, ["event_id"]).select(
                "event_id", name_struct.alias("first")
            ),
            event_names.select("event_id", *ARRIVAL_ORDER, name_struct.alias("latest")),
            event_requests,
        ]
    )
    # Nulls sort first, so seed rows (no timestamp) lead and messages precede requests on ties.
    order_by = ["ingest_ts", "request_id", *POSITION_COLUMNS]
    as_of_df = with_previous_values(
        timeline, ["event_id"], order_by, ["stored", "first", "latest"]
    )

    stored, first, latest = (
        col(f"previous_{name}") for name in ("stored", "first", "latest")
    )
    status = (
        when(stored.isNotNull(), "stored")
        .when(latest.isNotNull(), "arrived")
        .when(first.isNotNull(), "too_early")
        .otherwise("unknown")
    )
    served = coalesce(stored, when(latest.isNotNull(), first))
    return as_of_df.filter(col("request_id").isNotNull()).select(
        "request_id",
        status.alias("status"),
        served["event_name"].alias("served_name"),
        coalesce(latest, served)["event_name"].alias("current_name"),
    )


def find_ambiguous_city_names(facts: DataFrame) -> DataFrame:
    """Find city names that occur in multiple countries, with the group count for each country."""
    group_counts = (
        facts.filter(is_non_empty("city") & is_non_empty("country"))
        .groupBy("city", lower("country").alias("country"))
        .agg(count_distinct("group_id").alias("group_count"))
    )
    city_stats = group_counts.withColumn(
        "country_count", count("*").over(Window.partitionBy("city"))
    )
    return city_stats.filter(col("country_count") > 1)


def serving_table_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the four stored tables for consistency, since inserts are not atomic across them."""
    return find_inconsistencies(load_stored_tables(spark, data_dir))


def lookup_miss_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute miss rates and response sizes for the recorded requests against the stored tables."""
    return compute_miss_rates(
        load(spark, data_dir, "lookup_requests"), load_stored_tables(spark, data_dir)
    )


def event_lookup_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded event lookups against the stored events and the log."""
    return replay_event_lookups(
        load(spark, data_dir, "lookup_requests"),
        load(spark, data_dir, "stored_events"),
        load(spark, data_dir, "rsvp_log"),
    )


def ambiguous_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city names for which the city lookup merges groups from different countries."""
    return find_ambiguous_city_names(load_facts(spark, data_dir))
