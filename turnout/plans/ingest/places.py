"""Look up country and state names. The code sets overlap, so each has its own lookup table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, upper

from turnout.operators.skew import skew_safe_join
from turnout.sources.dataset import load


def with_country_name(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country_name`` by case-insensitive lookup of ``country``, falling back to the code."""
    enriched = _with_name(df, countries, upper("country"), "country_name")
    return enriched.withColumn("country_name", coalesce("country_name", "country"))


def with_state_name(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``state_name`` by exact match on ``state``, or null if the code is unknown."""
    return _with_name(df, states, col("state"), "state_name")


def activity_with_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every activity row enriched with its full country name."""
    activity = load(spark, data_dir, "staged_activity")
    return with_country_name(
        activity.select("event_id", "country", "state", "ingest_ms"),
        load(spark, data_dir, "country_names"),
    )


def _with_name(
    df: DataFrame, lookup: DataFrame, join_key: Column, output_col: str
) -> DataFrame:
    lookup = lookup.select(col("code").alias("_code"), col("name").alias(output_col))
    return skew_safe_join(
        df.withColumn("_code", join_key), lookup, ["_code"], "left"
    ).drop("_code")
