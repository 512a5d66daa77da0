"""Hot key detection and skew-aware joins and aggregations."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from turnout.session import (
    is_broadcastable,
    estimate_size_bytes,
    get_shuffle_partitions,
)

# Splitting a key with fewer rows than this costs more than it saves.
MIN_HOT_ROWS_CONF = "spark.turnout.skew.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 10_000

# A key is hot once it exceeds one salt bucket, i.e. 1/N of an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 4

# Key counts are estimated from a sample with about this many rows of the smallest hot key.
_SAMPLES_PER_HOT_KEY = 200

# Detection is skipped for tables too small to contain a hot key at this many bytes per row.
_MIN_ROW_BYTES = 32

# Key counts cannot be estimated for a stream, so every key gets this many salt buckets.
_STREAM_SALT_BUCKETS = 32

_SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot keys, each mapped to its number of salt buckets.

    These only affect how work is distributed. Every row is processed, whichever keys are hot.
    """

    keys: Sequence[str]
    pieces: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by sampling ``df``. Only a few per shuffle partition can be hot."""
        min_hot_rows = _get_min_hot_rows(df)
        if estimate_size_bytes(df) < min_hot_rows * _MIN_ROW_BYTES:
            return cls(keys, {})
        min_samples = min(min_hot_rows, _SAMPLES_PER_HOT_KEY)
        sample_df = df.select(xxhash64(*keys), lit(1)).sample(
            min_samples / min_hot_rows, seed=0
        )
        return cls(keys, _pieces(sample_df, min_samples))

    @classmethod
    def counted(cls, counts: DataFrame, keys: Sequence[str], size: str) -> "HotKeys":
        """Detect hot keys from precomputed row counts in the ``size`` column of ``counts``."""
        return cls(
            keys,
            _pieces(counts.select(xxhash64(*keys), size), _get_min_hot_rows(counts)),
        )

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys."""
        is_hot = xxhash64(*self.keys).isin(list(self.pieces))
        return df.filter(~is_hot), df.filter(is_hot)

    def group(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``aggregate``, a chain of aggregations that each group within a key.

        Rows with non-hot keys are shuffled once for the whole chain. Rows with hot keys stay
        distributed, so each step performs a partial aggregation before it shuffles.
        """
        non_hot_df, hot_df = self.split(df)
        result = aggregate(repartition_by_keys(non_hot_df, *self.keys))
        return result.unionByName(aggregate(hot_df)) if self else result

    def join(
        self,
        df: DataFrame,
        other: DataFrame,
        how: str = "inner",
        hint: str | None = None,
    ) -> DataFrame:
        """Join by salting the hot keys of ``df`` and replicating their rows in ``other`` per salt.

        The salt is a hash of the row and its input partition ID, which distributes even duplicate
        rows and is deterministic across task retries. ``hint`` is a join hint applied to
        ``other``.
        """
        join_keys = list(self.keys)
        if self:
            num_buckets = coalesce("_pieces", lit(1))
            df = self._salted(
                df, pmod(F.hash(spark_partition_id(), *df.columns), num_buckets)
            )
            other = self._salted(other, explode(sequence(lit(0), num_buckets - 1)))
            join_keys.append(_SALT_COLUMN)
        return df.join(other.hint(hint) if hint else other, join_keys, how).drop(
            _SALT_COLUMN
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        # ``of`` finds at most a few hot keys per shuffle partition, which bounds this broadcast.
        values_sql = ", ".join(
            f"({key}L, {num_buckets})" for key, num_buckets in self.pieces.items()
        )
        hot_keys_df = df.sparkSession.sql(f"VALUES {values_sql} AS hot(_key, _pieces)")
        joined_df = df.join(
            broadcast(hot_keys_df), xxhash64(*self.keys) == col("_key"), "left"
        )
        return joined_df.select(*df.columns, salt.alias(_SALT_COLUMN))


def skew_safe_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: str = "",
) -> DataFrame:
    """Join a possibly skewed ``df`` to a table with matching key types and few rows per key.

    Spark broadcasts ``other`` if it is small; otherwise hot keys are salted. Adaptive query
    execution is not enough, because it skips skew handling when one side is aggregated on the join
    key. ``how`` must be inner or one of the left joins. ``df`` is read twice unless ``size`` names
    a column of ``other`` holding its row count per key. For a stream, all keys are salted.
    """
    if is_broadcastable(other):
        return df.join(other, list(keys), how)
    if df.isStreaming:
        salted_df = df.withColumn(
            _SALT_COLUMN, pmod(F.hash(*df.columns), _STREAM_SALT_BUCKETS)
        )
        replicated_df = other.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), lit(_STREAM_SALT_BUCKETS - 1)))
        )
        return salted_df.join(replicated_df, [*keys, _SALT_COLUMN], how).drop(
            _SALT_COLUMN
        )
    hot_keys = HotKeys.counted(other, keys, size) if size else HotKeys.of(df, keys)
    return hot_keys.join(df, other, how)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the full number of shuffle partitions, regardless of input size.

    Spark sizes tasks by their input, so a small input with high fan-out would run in a single task.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _get_min_hot_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MIN_HOT_ROWS_CONF, str(_DEFAULT_MIN_HOT_ROWS)))


def _pieces(key_weights: DataFrame, min_weight: int) -> dict[int, int]:
    """Return the number of salt buckets for each hot key, given ``(key, weight)`` rows."""
    total_buckets = (
        get_shuffle_partitions(key_weights.sparkSession) * _SALT_BUCKETS_PER_PARTITION
    )
    totals_df = key_weights.toDF("key", "n").rollup("key").agg(F.sum("n").alias("n"))
    key_sizes = dict(
        totals_df.filter(col("n") > min_weight)
        .orderBy(desc("n"))
        .take(total_buckets + 1)
    )
    # The rollup's null key holds the grand total.
    bucket_size = max(min_weight, key_sizes.pop(None, 0) / total_buckets)
    return {
        key: math.ceil(n / bucket_size)
        for key, n in key_sizes.items()
        if n > bucket_size
    }
