"""Load corpus tables from a data directory and assign each document a unique join key."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from turnout.llm.arrays import split_batches
from turnout.llm.workspace import materialize
from turnout.operators.skew import skew_safe_join
from turnout.sources.dataset import table_path


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def map_text_batches(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF of type ``return_type``, without a shuffle.

    ``func`` receives small batches, with nulls as empty strings. Other columns stay in the JVM.
    """

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    return arrow_udf(apply_in_batches, return_type)(null_to_empty(text))


def join_text_metadata(
    texts: DataFrame, metadata: DataFrame, how: str = "left", *extra_keys: str
) -> DataFrame:
    """Join texts to much smaller metadata on ``key`` and any ``extra_keys``.

    The metadata grows with the corpus and compresses well, so a small file size does not make it
    safe to broadcast. A shuffle hash join is used instead, which avoids sorting the texts.
    """
    return texts.join(metadata.hint("shuffle_hash"), ["key", *extra_keys], how)


@dataclass(frozen=True)
class Corpus:
    """Documents as a unique ``key`` that follows ``doc_id`` order and a ``row`` struct of all columns.

    Operators shuffle only keys and small metadata, then join back to the rows at the end. The
    unique key prevents skew in that join, and the struct prevents column name collisions.
    """

    rows: DataFrame
    keyed_by_id: bool

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Key by ``doc_id``, or materialize surrogate keys if any id is null or duplicated."""
        id_counts = docs.groupBy("doc_id").agg(count("*").alias("uses"))
        if id_counts.filter(col("doc_id").isNull() | (col("uses") > 1)).isEmpty():
            key = col("doc_id").cast("long")
            return cls(docs.select(key.alias("key"), struct("*").alias("row")), True)

        temp_cols = [f"column_{i}" for i in range(len(docs.columns))]
        with_sort_keys = docs.select(
            "doc_id", null_to_empty("text"), spark_partition_id(), "*"
        )
        sorted_docs = with_sort_keys.toDF("id", "text", "split", *temp_cols).orderBy(
            asc_nulls_last("id"), "text", "split"
        )
        keyed_docs = materialize(
            sorted_docs.select(monotonically_increasing_id().alias("key"), *temp_cols),
            "rows",
        )
        row = struct(
            *(
                col(temp_col).alias(name)
                for temp_col, name in zip(temp_cols, docs.columns)
            )
        )
        return cls(keyed_docs.select("key", row.alias("row")), False)

    @property
    def texts(self) -> DataFrame:
        """The ``key``, ``doc_id`` and ``text`` columns, with null text as an empty string."""
        return self.rows.select(
            "key", "row.doc_id", null_to_empty("row.text").alias("text")
        )

    def without(self, keys: DataFrame) -> DataFrame:
        """Return the documents whose ``key`` is not in ``keys``, with their original columns."""
        return join_text_metadata(self.rows, keys.select("key"), "left_anti").select(
            "row.*"
        )

    def as_doc_ids(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the keys in ``column`` with the corresponding document ids."""
        if self.keyed_by_id:
            return df
        id_lookup = self.rows.select(
            col("key").alias(column), col("row.doc_id").alias("its_id")
        )
        resolved = skew_safe_join(df, id_lookup, [column]).withColumn(
            column, col("its_id")
        )
        return resolved.select(*df.columns)
