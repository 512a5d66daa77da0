"""Deduplication, ranking and joins by key. Rows are reduced map-side before a shuffle."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    current_timestamp,
    expr,
    shiftright,
    struct,
)

from turnout.schemas import ARRIVAL_ORDER
from turnout.session import is_broadcastable

# Maximum number of a batch's distinct leading-key values to push down to the scan individually.
_MAX_PUSHDOWN_KEYS = 1_000

# For longer IN lists, Spark pushes only the min/max range down to Parquet's page index.
_MAX_IN_LIST_SIZE = 10


def first_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Nulls sort first."""
    return _select_one_by_key(df, keys, order_by, F.min)


def deduplicate_by_arrival(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the earliest-arriving row per key, in a batch or in an update-mode stream.

    Streaming keys are kept in Spark's state store and never expire. A row is emitted when its key
    is new, and the key is emitted again only if a later micro-batch has an earlier-arriving row.
    """
    if not df.isStreaming:
        return first_by_key(df, keys)
    # In a stream this is the micro-batch timestamp, which stays the same when the batch is replayed.
    batch_ts = current_timestamp()
    first_rows = first_by_key(
        df.withColumn("_batch", batch_ts), keys, [*ARRIVAL_ORDER, "_batch"]
    )
    return first_rows.filter(col("_batch") == batch_ts).drop("_batch")


def last_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. Nulls sort first."""
    return _select_one_by_key(df, keys, order_by, F.max)


def top_n_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a task sends few rows even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("place", row_number).filter(col("place") <= n)
    return top_rows.withColumn("place", col("place").cast("long"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *conditions: Column,
) -> DataFrame:
    """Join on null-safe equality of ``keys`` plus any ``conditions``. Keys come from ``left``."""
    aliases = {key: f"_other_{key}" for key in keys}
    key_conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(
        right.withColumnsRenamed(aliases), [*key_conditions, *conditions], how
    ).drop(*aliases.values())


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` whose key occurs in a cached or materialized ``batch``.

    For a large table, a small batch's leading-key values are pushed down to the scan, which reads
    only the matching pages of sorted files; a larger batch pushes down their min/max range. Spark
    knows the actual size of such a batch and broadcasts a small one, so the table is not shuffled.
    """
    if not is_broadcastable(table):
        leading_key = col(keys[0])
        key_values = [
            key
            for (key,) in batch.select(leading_key)
            .distinct()
            .take(_MAX_PUSHDOWN_KEYS + 1)
        ]
        if len(key_values) <= _MAX_PUSHDOWN_KEYS:
            predicate = _build_in_predicate(
                leading_key, [key for key in key_values if key is not None]
            )
        else:
            predicate = leading_key.between(
                *batch.agg(F.min(leading_key), F.max(leading_key)).first()
            )
        table = table.filter(predicate | leading_key.isNull())
    return null_safe_join(table, batch.select(*keys), keys, "left_semi")


def count_distinct_messages(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact count ``n`` of distinct log positions per key, so duplicates count once.

    Offsets are dense, so they are shuffled as 64-bit masks instead of one row each.
    """
    word_index = shiftright("log_offset", 6).alias("_word")
    bit = expr("shiftleft(1L, int(log_offset & 63))")
    masks = df.groupBy(*keys, "log_partition", word_index).agg(
        bit_or(bit).alias("_mask")
    )
    return masks.groupBy(*keys).agg(F.sum(bit_count("_mask")).alias("n"))


def _build_in_predicate(column: Column, values: list) -> Column:
    if len(values) <= _MAX_IN_LIST_SIZE:
        return column.isin(values)
    return _build_in_predicate(column, values[::2]) | _build_in_predicate(
        column, values[1::2]
    )


def _select_one_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    aggregated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *value_cols)).alias("_row")
    )
    return aggregated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
