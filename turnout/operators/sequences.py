"""Ordered per-key operations that avoid sorting a hot key in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from turnout.operators.keyed import null_safe_join
from turnout.operators.skew import HotKeys, skew_safe_join
from turnout.session import get_shuffle_partitions
from turnout.sources.scratch import materialize


def with_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the row number and previous non-null values within each key.

    Adds a 1-based ``position`` and, for each column in ``value_cols``, a ``previous_<column>``
    holding its last non-null value in a preceding row. This acts as a lag on a column without
    nulls, and as an as-of join on a union of two tables.

    Non-hot keys use a plain window. Hot keys are range-partitioned into evenly sized slices; each
    slice is windowed independently and then combined with the row counts and last values of the
    preceding slices. If ``keys`` is empty, the whole table is treated as one hot key.
    """
    if not keys:
        return _with_previous_by_slice(
            df.withColumn("_whole", lit(0)), ["_whole"], order_by, value_cols
        ).drop("_whole")
    hot_keys = HotKeys.of(df, keys)
    non_hot_df, hot_df = hot_keys.split(df)
    result = _with_previous_by_window(non_hot_df, keys, order_by, value_cols)
    return (
        result.unionByName(_with_previous_by_slice(hot_df, keys, order_by, value_cols))
        if hot_keys
        else result
    )


def runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return the first row of each run of equal values per key. Keys and values must be non-null.

    ``position`` is the 1-based run number, and ``previous_<value_col>`` is the previous run's
    value. Most keys have a single run, which an aggregation detects; only the rest are sorted.
    """
    summaries = df.groupBy(*keys).agg(
        F.min(struct(*order_by, value_col)).alias("first"),
        (F.min(value_col) != F.max(value_col)).alias("varies"),
    )
    summaries = materialize(summaries, "key-summaries")
    first_runs = summaries.select(
        *keys, "first.*", lit(1).cast("long").alias("position")
    )

    multi_run_keys = materialize(
        summaries.filter("varies").select(*keys), "varying-keys"
    )
    multi_run_df = skew_safe_join(df, multi_run_keys, keys, "left_semi").distinct()
    lagged_df = with_previous_values(
        materialize(multi_run_df, "varying-rows"), keys, order_by, [value_col]
    )
    changes = lagged_df.filter(col(value_col) != col(f"previous_{value_col}")).drop(
        "position"
    )
    numbered_changes = with_previous_values(
        materialize(changes, "changes"), keys, order_by
    )
    later_runs = numbered_changes.withColumn("position", col("position") + 1)
    return later_runs.unionByName(first_runs, allowMissingColumns=True)


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_previous_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    window = _preceding_rows_window(keys, order_by)
    return df.select(
        "*",
        (count("*").over(window) + 1).alias("position"),
        *(
            last(name, ignorenulls=True).over(window).alias(f"previous_{name}")
            for name in value_cols
        ),
    )


def _with_previous_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    # Break ties on the input partition ID so that duplicate rows are also distributed. Range bounds
    # are sampled, so materialize the slices before reading them twice.
    partitioned_df = df.withColumn("_slice", spark_partition_id()).repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order_by, "_slice"
    )
    sliced_df = materialize(
        partitioned_df.withColumn("_slice", spark_partition_id()), "slices"
    )
    slice_keys = [*keys, "_slice"]

    slice_summaries = sliced_df.groupBy(*slice_keys).agg(
        count("*").alias("_rows"),
        *(
            max_by(name, when(col(name).isNotNull(), struct(*order_by))).alias(name)
            for name in value_cols
        ),
    )
    window = _preceding_rows_window(keys, ["_slice"])
    initial_states = slice_summaries.select(
        *slice_keys,
        coalesce(F.sum("_rows").over(window), lit(0)).alias("_rows"),
        *(
            last(name, ignorenulls=True).over(window).alias(f"_open_{name}")
            for name in value_cols
        ),
    )

    # Safe to broadcast: at most one initial state per shuffle partition, plus one per hot key.
    windowed_df = _with_previous_by_window(sliced_df, slice_keys, order_by, value_cols)
    return null_safe_join(windowed_df, broadcast(initial_states), slice_keys).select(
        *df.columns,
        (col("position") + col("_rows")).alias("position"),
        *(
            coalesce(f"previous_{name}", f"_open_{name}").alias(f"previous_{name}")
            for name in value_cols
        ),
    )
