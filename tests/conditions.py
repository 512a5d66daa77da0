"""Context managers that simulate large tables, unreadable files and write failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from turnout.operators.skew import MIN_HOT_ROWS_CONF
from turnout.session import setting


@contextmanager
def treating_tables_as_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths: disable automatic broadcast joins and split hot keys."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, MIN_HOT_ROWS_CONF, "5"),
    ):
        yield


@contextmanager
def stopping_at(folder: str) -> Iterator[None]:
    """Fail Parquet writes under any directory named ``folder``, and expect the block to raise."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer: DataFrameWriter, path: str, **options: object) -> None:
        if f"/{folder}/" in path:
            raise OSError("stopped by the test")
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        yield


@contextmanager
def never_reading(folder: Path | str) -> Iterator[None]:
    """Temporarily zero out the existing data files under ``folder`` so that reading them fails."""
    original_contents = {
        path: path.read_bytes() for path in Path(folder).rglob("part-*")
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)
