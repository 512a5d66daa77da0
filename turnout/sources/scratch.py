"""Working storage in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from turnout.session import is_local_mode
from turnout.sources import files


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that every executor can access.

    Results are read from it lazily, so it is not cleaned up here; apply an age-based retention
    policy to the shared directory.
    """
    return files.join(_get_scratch_root(spark), f"{label}-{uuid.uuid4().hex}")


@contextmanager
def temporary_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it on exit."""
    path = scratch_dir(spark, label)
    try:
        yield path
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates lineage in a way that survives executor loss, and gives the optimizer the actual
    size of ``rows`` for downstream joins.
    """
    spark = rows.sparkSession
    path = scratch_dir(spark, label)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return files.join(checkpoint_dir, f"turnout-{context.applicationId}")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return Path(tempfile.mkdtemp(prefix="turnout-")).as_uri()
