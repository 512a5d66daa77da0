"""Log delivery audits for missing, duplicate and late messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    percentile_approx,
    sequence,
    shiftright,
    try_subtract,
)

from turnout.functions.clock import (
    DAY_MS,
    GRACE_HOURS,
    HOUR_MS,
    MINUTE_MS,
    floor_to,
    ingest_ms,
)
from turnout.operators.keyed import count_distinct_messages
from turnout.operators.sequences import with_previous_values
from turnout.operators.skew import HotKeys, skew_safe_join
from turnout.plans.ingest.facts import load_facts
from turnout.schemas import ARRIVAL_ORDER, POSITION_COLUMNS
from turnout.sources.scratch import materialize

OUTAGE_THRESHOLD_MS = 10 * MINUTE_MS

# Offsets are compared in blocks of 2**12, since a whole log partition is too large for one task.
_BLOCK_BITS = 12

# The quantile rank error is at most 1 / accuracy, as a fraction of the hour's rows.
_QUANTILE_ACCURACY = 2_000


def audit_offsets(messages: DataFrame, block_bits: int = _BLOCK_BITS) -> DataFrame:
    """Return each log partition's offset range and its duplicate, missing and out-of-order counts.

    Adjacent offsets are compared within each block, and then across block boundaries.
    """
    offsets = messages.select(
        *ARRIVAL_ORDER, shiftright("log_offset", block_bits).alias("block")
    )
    blocks = HotKeys.of(offsets, ["log_partition", "block"]).group(
        offsets, _audit_blocks
    )
    blocks = materialize(blocks, "offset-blocks")
    boundaries = with_previous_values(
        blocks, ["log_partition"], ["block"], ["last_offset", "last_ts"]
    )
    first_offset = F.min("first_offset")
    last_offset = F.max("last_offset")
    message_count = F.sum("messages")
    return (
        boundaries.withColumn(
            "gap", col("first_offset") - col("previous_last_offset") > 1
        )
        .withColumn("fell", col("first_ts") < col("previous_last_ts"))
        .groupBy("log_partition")
        .agg(
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            message_count.alias("messages"),
            (F.sum("copies") - message_count).alias("repeats"),
            (F.sum("gaps") + count_if("gap")).alias("gaps"),
            (last_offset - first_offset + 1 - message_count).alias("missing"),
            (F.sum("backward") + count_if("fell")).alias("backward"),
        )
    )


def find_outages(
    facts: DataFrame, threshold_ms: int = OUTAGE_THRESHOLD_MS
) -> DataFrame:
    """Find ingestion gaps longer than ``threshold_ms`` and count the RSVPs delayed by each."""
    outages = materialize(_find_time_gaps(facts, threshold_ms), "outages")
    first_day, last_day = (
        floor_to(col(bound), DAY_MS) for bound in ("start_ms", "end_ms")
    )
    outages_by_day = outages.withColumn(
        "day", explode(sequence(first_day, last_day, lit(DAY_MS)))
    )
    response_ms = col("mtime")
    rsvps = facts.filter(response_ms < ingest_ms()).select(
        *POSITION_COLUMNS,
        "ingest_ts",
        "mtime",
        floor_to(response_ms, DAY_MS).alias("day"),
    )
    backlog = skew_safe_join(rsvps, outages_by_day, ["day"]).filter(
        (response_ms > col("start_ms"))
        & (response_ms < col("end_ms"))
        & (ingest_ms() >= col("end_ms"))
    )
    return outages.join(
        count_distinct_messages(backlog, ["start_ms"]), "start_ms", "left"
    ).select("start_ms", "end_ms", coalesce("n", lit(0)).alias("backlog"))


def compute_hourly_lag(facts: DataFrame) -> DataFrame:
    """Compute RSVP ingestion lag statistics per arrival hour. Quantiles are approximate."""
    lag = try_subtract(ingest_ms(), "mtime").alias("lag")
    lags = facts.select(floor_to(ingest_ms(), HOUR_MS).alias("hour_ms"), lag).dropna()
    quantiles = percentile_approx("lag", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return lags.groupBy("hour_ms").agg(
        count("*").alias("n"),
        count_if(col("lag") > GRACE_HOURS * HOUR_MS).alias("late"),
        F.max("lag").alias("max_ms"),
        quantiles[0].alias("p50_ms"),
        quantiles[1].alias("p90_ms"),
        quantiles[2].alias("p99_ms"),
    )


def log_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the archive's log offsets for missing, duplicate and out-of-order messages."""
    return audit_offsets(load_facts(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion gaps longer than ten minutes, each with its backlog."""
    return find_outages(load_facts(spark, data_dir))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's hourly lag and count of RSVPs past the reports' 1-hour grace period."""
    return compute_hourly_lag(load_facts(spark, data_dir))


def _audit_blocks(placed: DataFrame) -> DataFrame:
    distinct_offsets = placed.groupBy("log_partition", "block", "log_offset").agg(
        count("*").alias("copies"), F.min("ingest_ts").alias("ingest_ts")
    )
    block_window = Window.partitionBy("log_partition", "block").orderBy("log_offset")
    return (
        distinct_offsets.withColumn(
            "gap", col("log_offset") - F.lag("log_offset").over(block_window) > 1
        )
        .withColumn("fell", col("ingest_ts") < F.lag("ingest_ts").over(block_window))
        .groupBy("log_partition", "block")
        .agg(
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            min_by("ingest_ts", "log_offset").alias("first_ts"),
            max_by("ingest_ts", "log_offset").alias("last_ts"),
            count("*").alias("messages"),
            F.sum("copies").alias("copies"),
            count_if("gap").alias("gaps"),
            count_if("fell").alias("backward"),
        )
    )


def _find_time_gaps(facts: DataFrame, threshold_ms: int) -> DataFrame:
    # An outage cannot fit inside a time bucket as wide as the threshold, so only a bucket's first
    # and last arrivals can bound one.
    time_buckets = facts.groupBy(floor_to(ingest_ms(), threshold_ms).alias("slot")).agg(
        F.min(ingest_ms()).alias("first_ms"), F.max(ingest_ms()).alias("last_ms")
    )
    lagged_df = with_previous_values(time_buckets, [], ["slot"], ["last_ms"])
    gaps = lagged_df.select("previous_last_ms", "first_ms").toDF("start_ms", "end_ms")
    return gaps.filter(col("end_ms") - col("start_ms") > threshold_ms)
