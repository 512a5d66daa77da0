"""Report document storage: one line of JSON per file, in a directory named after the report."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, posexplode, split

from turnout.sources import files


def write_report(document: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one file containing the single row's ``document``."""
    document.select("document").repartition(1).write.mode("overwrite").text(path)


def read_report_lines(
    spark: SparkSession, root: str, report_dirs: Iterable[str]
) -> DataFrame:
    """Read every line of every file in ``report_dirs`` under ``root``, regardless of file name."""
    files_df = spark.read.text(
        files.join(root, f"{{{','.join(report_dirs)}}}"), wholetext=True
    )
    path = col("_metadata.file_path")
    return files_df.select(
        path.alias("file_id"),
        element_at(split(path, "/"), -2).alias("folder"),
        col("_metadata.file_modification_time").alias("written_ts"),
        posexplode(split("value", r"\r?\n")).alias("line_no", "line_text"),
    )


def write_hourly_documents(documents: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one file per report and hour."""
    num_partitions = documents.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = documents.select(
        "report", "window_end_ms", "document"
    ).repartition(num_partitions, "report", "window_end_ms")
    repartitioned_df.write.mode("overwrite").partitionBy(
        "report", "window_end_ms"
    ).text(path)


def read_hourly_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents written by ``write_hourly_documents``."""
    stored_df = spark.read.schema(
        "value string, report string, window_end_ms long"
    ).text(path)
    return stored_df.select("report", "window_end_ms", col("value").alias("document"))
