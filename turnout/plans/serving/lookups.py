"""The five lookup queries, for a single argument or a batch of requests.

Arguments are matched exactly and passed as literals, so quotes and wildcards need no escaping.
An unknown or null argument returns no rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from turnout.operators.skew import skew_safe_join
from turnout.plans.ingest.facts import load_facts
from turnout.plans.serving.tables import (
    CITIES_BY_COUNTRY,
    EVENTS_BY_GROUP,
    EVENTS_BY_ID,
    GROUPS_BY_CITY,
    ServingStore,
    TableSpec,
    build_archive_candidates,
    flatten_columns,
)
from turnout.sources.dataset import load

EVENT_DETAIL_COLUMNS = (
    "event_name",
    "event_time",
    "group_topics",
    "group_name",
    "city",
    "country",
)


@dataclass(frozen=True)
class Lookup:
    """A parameterized lookup, defined by its source table, key column and output columns."""

    route: str
    table: TableSpec
    key: str
    argument: str
    answer: tuple[str, ...]

    def find(self, table: DataFrame, value: str | int | None) -> DataFrame:
        """Look up a single key. The filter is pushed down to files sorted by that key."""
        key_literal = lit(value).try_cast(self.table.schema[self.key].dataType)
        return table.filter(col(self.key) == key_literal).select(*self.answer)

    def calls(self, requests: DataFrame) -> DataFrame:
        """Return the requests for this route, with the argument column aliased to the key name."""
        route_requests = requests.filter(col("route") == self.route)
        return route_requests.select(
            "request_id", "requested_ts", col(self.argument).alias(self.key)
        )

    def answer_all(self, table: DataFrame, requests: DataFrame) -> DataFrame:
        """Run a batch of lookups and return each matching row with its ``requests`` count.

        Requests are aggregated by key before the join, so hot keys do not duplicate result rows.
        """
        request_counts = (
            self.calls(requests).groupBy(self.key).agg(count("*").alias("requests"))
        )
        value_cols = [name for name in self.answer if name != self.key]
        matched = skew_safe_join(
            table.distinct() if self.table.is_set else table, request_counts, [self.key]
        )
        return flatten_columns(matched.select(self.key, "requests", *value_cols))


COUNTRIES_ROUTE = "all_countries"
CITIES_LOOKUP = Lookup(
    "all_cities_by_country", CITIES_BY_COUNTRY, "country", "text_arg", ("city",)
)
EVENT_LOOKUP = Lookup(
    "event_by_id", EVENTS_BY_ID, "event_id", "text_arg", EVENT_DETAIL_COLUMNS
)
GROUPS_LOOKUP = Lookup(
    "groups_by_city",
    GROUPS_BY_CITY,
    "city",
    "text_arg",
    ("city", "group_name", "group_id"),
)
GROUP_EVENTS_LOOKUP = Lookup(
    "events_by_group", EVENTS_BY_GROUP, "group_id", "group_id", EVENT_DETAIL_COLUMNS
)
LOOKUPS = {
    lookup.route: lookup
    for lookup in (CITIES_LOOKUP, EVENT_LOOKUP, GROUPS_LOOKUP, GROUP_EVENTS_LOOKUP)
}
ROUTES = (COUNTRIES_ROUTE, *LOOKUPS)


def list_countries(cities: DataFrame) -> DataFrame:
    """Return the distinct country codes in the cities table."""
    return cities.select("country").distinct()


def run_lookup(
    store: ServingStore, route: str, argument: str | int | None = None
) -> DataFrame:
    """Run a single lookup for one of the five ``ROUTES`` against the serving tables."""
    if route == COUNTRIES_ROUTE:
        return list_countries(store.table(CITIES_BY_COUNTRY).read())
    lookup = LOOKUPS[route]
    return lookup.find(store.table(lookup.table).read(), argument)


def all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all countries with events, combining the stored cities table and the archive."""
    archived = CITIES_BY_COUNTRY.accepted(
        build_archive_candidates(load_facts(spark, data_dir))
    )
    stored = load(spark, data_dir, "stored_cities")
    return list_countries(stored.unionByName(archived.select(*stored.columns)))


def cities_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the cities for each requested country."""
    return _run_lookup_requests(spark, data_dir, CITIES_LOOKUP).select(
        "country", "city", "requests"
    )


def event_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the details for each requested event. Ids are strings, so leading zeros matter."""
    return _run_lookup_requests(spark, data_dir, EVENT_LOOKUP)


def groups_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the groups for each requested city. Cities with the same name are treated as one."""
    return _run_lookup_requests(spark, data_dir, GROUPS_LOOKUP).select(
        "city", "group_id", "group_name", "requests"
    )


def events_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested group's events. Events with identical details are not deduplicated."""
    return _run_lookup_requests(spark, data_dir, GROUP_EVENTS_LOOKUP)


def _run_lookup_requests(
    spark: SparkSession, data_dir: str, lookup: Lookup
) -> DataFrame:
    table = load(spark, data_dir, lookup.table.stored_as)
    return lookup.answer_all(table, load(spark, data_dir, "lookup_requests"))
