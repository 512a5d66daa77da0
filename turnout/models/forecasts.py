"""Forecasts of the next day's RSVPs, per event and per country and hour."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log1p,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

from turnout.defaults import FORECAST_CUTOFF
from turnout.functions.clock import (
    DAY_MS,
    HOUR_MS,
    epoch_ms,
    floor_to,
    hour_of_day,
    ingest_ms,
)
from turnout.functions.numbers import clamp
from turnout.functions.text import is_non_empty
from turnout.operators.skew import HotKeys
from turnout.plans.ingest.facts import load_facts
from turnout.plans.insights.volume import count_hourly_messages
from turnout.schemas import POSITION_COLUMNS
from turnout.sources.scratch import materialize

# Smoothing kernel weights, keyed by offset in hours.
SMOOTHING_WEIGHTS = {-2: 0.25, -1: 0.6, 0: 1.0, 1: 0.6, 2: 0.25}

# Pseudo-count of RSVPs per hour that shrinks a country's hourly seasonality towards uniform.
PRIOR_RSVPS = 4.0


def event_forecast(facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return previous-day, actual and predicted next-day RSVPs per event known at ``cutoff``.

    Fits a log-scale linear regression on each event's recent RSVP rate, weighted by whether the
    event is past, imminent or far off. Snapshots from all earlier days form the training set.
    """
    snapshots = materialize(
        _build_event_snapshots(facts, epoch_ms(cutoff)), "event-views"
    )
    snapshots = snapshots.withColumns(
        {"features": _event_features(), "label": log1p("actual")}
    )
    train_df = snapshots.filter(col("days_back") > 0)
    test_df = snapshots.filter(col("days_back") == 0)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        test_df = test_df.withColumn("prediction", lit(min_label or 0.0))
    else:
        test_df = (
            LinearRegression(regParam=1e-3, solver="normal")
            .fit(train_df)
            .transform(test_df)
        )
    predicted = greatest(expm1("prediction"), lit(0.0))
    return test_df.select(
        "event_id", "previous_day", "actual", predicted.alias("predicted")
    )


def hourly_forecast(facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return actual and predicted hourly RSVPs per known country for the day after ``cutoff``.

    ``cutoff`` must be a whole hour. The forecast is the country's mean hourly count times an
    hour-of-day factor, which is smoothed over neighbouring hours and stays near 1 at low volume.
    """
    cutoff_ms = epoch_ms(cutoff)
    if cutoff_ms % HOUR_MS:
        raise ValueError(f"the cutoff must be a whole hour, not {cutoff}")
    is_past = col("hour_ms") < cutoff_ms
    slot_counts = (
        count_hourly_messages(facts)
        .filter(col("hour_ms") < cutoff_ms + DAY_MS)
        .groupBy("country", hour_of_day(col("hour_ms") - cutoff_ms).alias("slot"))
        .agg(
            F.sum(when(is_past, col("n"))).alias("past"),
            F.sum(when(~is_past, col("n"))).alias("next"),
        )
    )
    counts_by_slot = map_from_entries(
        collect_list(struct("slot", struct("past", "next")))
    )
    first_hour = facts.agg(floor_to(F.min(ingest_ms()), HOUR_MS)).scalar()
    country_slots = (
        slot_counts.groupBy("country")
        .agg(F.sum("past").alias("total"), counts_by_slot.alias("slots"))
        .filter(col("total") > 0)
        .withColumn("history_hours", (cutoff_ms - first_hour) / HOUR_MS)
        .withColumn("slot", explode(sequence(lit(0), lit(23))))
    )

    weighted_rsvps = lit(0.0)
    weighted_hours = lit(0.0)
    for offset, weight in SMOOTHING_WEIGHTS.items():
        slot = pmod(col("slot") + offset, lit(24))
        weighted_rsvps += weight * coalesce(
            try_element_at("slots", slot)["past"], lit(0)
        )
        weighted_hours += weight * floor((col("history_hours") + slot) / 24)
    mean = col("total") / col("history_hours")
    return country_slots.select(
        "country",
        (cutoff_ms + col("slot").cast("long") * HOUR_MS).alias("hour_ms"),
        coalesce(try_element_at("slots", "slot")["next"], lit(0)).alias("actual"),
        (
            mean
            * (weighted_rsvps + PRIOR_RSVPS)
            / (mean * weighted_hours + PRIOR_RSVPS)
        ).alias("predicted"),
    )


def forecast_event_rsvps(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each known event's RSVP count for the day after ``cutoff``."""
    return event_forecast(load_facts(spark, data_dir), cutoff)


def forecast_hourly_activity(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each country's hourly RSVP volume for the day after ``cutoff``."""
    return hourly_forecast(load_facts(spark, data_dir), cutoff)


def _build_event_snapshots(facts: DataFrame, cutoff_ms: int) -> DataFrame:
    """Build event snapshots as of ``days_back`` days before the cutoff, with next-day RSVPs.

    Each event has one snapshot per day since its first RSVP, derived from its daily counts.
    """
    rsvps = facts.filter(is_non_empty("event_id")).select(
        *POSITION_COLUMNS, "event_id", "event_time_ms", ingest_ms().alias("at")
    )

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        # The day after the cutoff is 0, and the one before it is 1.
        day_offset = (-floor((col("at") - cutoff_ms) / DAY_MS)).alias("back")
        per_day = df.distinct().groupBy("event_id", day_offset)
        daily = per_day.agg(
            count("*").alias("n"),
            F.max("event_time_ms").alias("start"),
            F.min("at").alias("at"),
        )
        days = collect_list(struct("back", "n", "start")).alias("days")
        return daily.groupBy("event_id").agg(days, F.min("at").alias("first_at"))

    days_back = col("days_back")
    max_days_back = array_max("days.back")

    def filter_days(min_offset: Column, max_offset: Column) -> Column:
        return F.filter("days", lambda day: day["back"].between(min_offset, max_offset))

    def sum_rsvps(min_offset: Column, max_offset: Column) -> Column:
        return aggregate(
            filter_days(min_offset, max_offset)["n"],
            lit(0).cast("long"),
            lambda acc, x: acc + x,
        )

    events = (
        HotKeys.of(rsvps, ["event_id"])
        .group(rsvps, aggregate_by_day)
        .filter(max_days_back > 0)
    )
    snapshot_ms = cutoff_ms - days_back * DAY_MS
    start_ms = array_max(filter_days(days_back + 1, max_days_back)["start"]).cast(
        "double"
    )
    return events.withColumn(
        "days_back", explode(sequence(lit(0), max_days_back - 1))
    ).select(
        "event_id",
        "days_back",
        sum_rsvps(days_back + 1, max_days_back).alias("total"),
        sum_rsvps(days_back + 1, days_back + 1).alias("previous_day"),
        sum_rsvps(days_back + 2, days_back + 2).alias("day_before"),
        sum_rsvps(days_back, days_back).alias("actual"),
        ((snapshot_ms - col("first_at")) / DAY_MS).alias("age_days"),
        ((start_ms - snapshot_ms) / HOUR_MS).alias("lead_hours"),
    )


def _event_features() -> Column:
    """Build the feature vector by crossing RSVP rate features with two lead-time weights."""
    lead_hours = coalesce("lead_hours", lit(100.0))
    open_weight = clamp(lead_hours / 18, 0.0, 1.0)
    imminence_weight = open_weight * exp(-greatest(lead_hours - 24, lit(0.0)) / 24)
    log_previous_day = log1p("previous_day")
    rate_features = [
        lit(1.0),
        log_previous_day,
        least(log_previous_day, lit(1.0)),
        log1p("day_before"),
        log1p(col("total") / (col("age_days") + 1)),
        exp(-col("age_days")),
    ]
    return array_to_vector(
        array(
            *(
                x * weight
                for x in rate_features
                for weight in (open_weight, imminence_weight)
            )
        )
    )
