"""Helpers for materializing intermediate tables to shared storage and caching objects per worker."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from turnout.session import setting
from turnout.sources.scratch import scratch_dir, temporary_dir

Data = TypeVar("Data")
Built = TypeVar("Built")

# Rows hold entire texts or token id lists, so use small row groups to limit writer and reader memory.
ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "8",
}


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and reload them, so they survive executor loss."""
    return _write_and_reload(rows, scratch_dir(rows.sparkSession, label))


@contextmanager
def stored_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit. Use for large, short-lived tables."""
    with temporary_dir(rows.sparkSession, label) as path:
        yield _write_and_reload(rows, path)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each write's shuffle files as soon as it finishes."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def cache_per_worker(
    spark: SparkSession, data: Data, factory: Callable[[Data], Built]
) -> Callable[[], Built]:
    """Return a getter that lazily computes ``factory(data)`` once per Python worker.

    ``data`` is broadcast, so the caller must bound its size.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_create


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with shuffle_cleanup(spark):
        rows.write.options(**ROW_GROUP_OPTIONS).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
