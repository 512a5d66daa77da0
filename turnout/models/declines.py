"""Predict the probability that an RSVP is a decline.

The model is a logistic regression on the member's decline rate, the group's decline rate and the
lead time before the event.
"""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    get,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    rint,
    when,
    xxhash64,
)

from turnout.defaults import FORECAST_CUTOFF
from turnout.functions.clock import HOUR_MS, epoch_ms, ingest_ms, timestamp_literal
from turnout.functions.numbers import clamp, linear_predictor
from turnout.operators.skew import skew_safe_join
from turnout.plans.ingest.facts import load_facts
from turnout.schemas import POSITION_COLUMNS
from turnout.sources.scratch import materialize

# Pseudo-counts that smooth each key's decline rate towards the global rate.
PRIOR_ANSWERS = {"member_id": 4, "group_id": 15}

# Training rows use out-of-fold rates to prevent target leakage.
NUM_FOLDS = 5

# Feature bin width. The model is fitted on counts per bin, so the cost of an iteration does not
# depend on the number of responses.
GRID_STEP = 0.125

_FEATURES = ["member_id_odds", "group_id_odds", "log_lead", "no_start_time"]
_MIN_PROBABILITY = 1e-4


def predict_decline_probabilities(facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the yes/no responses before ``cutoff`` and predict ``p_no`` for those from then on."""
    responses = materialize(_answers(facts, cutoff), "answers")
    train_df = responses.filter("known")
    n_responses, n_declines = train_df.agg(count("*"), count_if("declined")).first()
    global_rate = (n_declines + 1) / (n_responses + 2)
    p_no = lit(global_rate)
    if 0 < n_declines < n_responses:
        for key in PRIOR_ANSWERS:
            responses = _with_log_odds(responses, train_df, key, global_rate)
        p_no = clamp(
            _fit_logistic_regression(responses.filter("known")),
            _MIN_PROBABILITY,
            1 - _MIN_PROBABILITY,
        )
    return responses.filter(~col("known")).select(
        *POSITION_COLUMNS, "declined", p_no.alias("p_no")
    )


def predict_declines(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Return the predicted decline probabilities and actual outcomes for the archive's last day."""
    return predict_decline_probabilities(load_facts(spark, data_dir), cutoff)


def _answers(facts: DataFrame, cutoff: datetime) -> DataFrame:
    lead_hours = (
        col("event_time_ms").cast("double") - coalesce("mtime", ingest_ms())
    ) / HOUR_MS
    responses = facts.filter(col("response").isin("yes", "no")).select(
        *POSITION_COLUMNS,
        *PRIOR_ANSWERS,
        (col("response") == "no").alias("declined"),
        (col("ingest_ts") < timestamp_literal(epoch_ms(cutoff))).alias("known"),
        log1p(greatest(lead_hours, lit(0.0))).alias("log_lead"),
        lead_hours.isNull().cast("double").alias("no_start_time"),
        # Keep a member's resent and updated responses to an event in the same fold.
        pmod(xxhash64("member_id", "event_id"), lit(NUM_FOLDS))
        .cast("int")
        .alias("fold"),
    )
    return responses.withColumn("log_lead", _round_to_grid("log_lead")).distinct()


def _with_log_odds(
    df: DataFrame, train_df: DataFrame, key: str, global_rate: float
) -> DataFrame:
    """Target-encode ``key`` as ``<key>_odds``, the smoothed out-of-fold log odds of a decline."""
    prior_weight = PRIOR_ANSWERS[key]
    declined = col("declined")
    # One entry per held-out fold, plus a final entry computed from all folds.
    log_odds_by_fold = [
        log(
            (count_if(declined & (col("fold") != fold)) + prior_weight * global_rate)
            / (
                count_if(~declined & (col("fold") != fold))
                + prior_weight * (1 - global_rate)
            )
        )
        for fold in range(NUM_FOLDS + 1)
    ]
    lookup_df = materialize(
        train_df.groupBy(key).agg(array(*log_odds_by_fold).alias("odds")),
        "decline-odds",
    )
    row_log_odds = get("odds", when(col("known"), col("fold")).otherwise(NUM_FOLDS))
    default_log_odds = lit(math.log(global_rate / (1 - global_rate)))
    joined = skew_safe_join(df, lookup_df, [key], "left")
    return joined.withColumn(
        f"{key}_odds", coalesce(row_log_odds, default_log_odds)
    ).drop("odds")


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a native column expression."""
    label = col("declined").cast("double").alias("label")
    bin_counts = train_df.groupBy(
        *(_round_to_grid(feature).alias(feature) for feature in _FEATURES), label
    ).count()
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-3, tol=1e-4, maxIter=25
    )
    model = estimator.fit(assembler.transform(materialize(bin_counts, "decline-cells")))
    return 1 / (
        1
        + exp(
            -linear_predictor(map(col, _FEATURES), model.coefficients, model.intercept)
        )
    )


def _round_to_grid(col_name: str) -> Column:
    return rint(col(col_name) / GRID_STEP) * GRID_STEP
