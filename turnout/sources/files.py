"""File helpers that work on every file system that Spark can read."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark skips a file that is a week older than the newest one, such as a backfill copied
# with its modification times preserved. This value effectively disables the age limit.
_MAX_FILE_AGE = "3650000d"


def join(root: str, *parts: str) -> str:
    """Join ``parts`` onto ``root``, ignoring any trailing slash on ``root``."""
    return "/".join([str(root).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Write Parquet partitioned by ``columns``, overwriting only the partitions in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)


def with_success_marker(writer: DataFrameWriter) -> DataFrameWriter:
    """Enable the ``_SUCCESS`` marker that ``is_complete`` needs, overriding the cluster default."""
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(directory, "_SUCCESS"))


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in ``directory`` from a single listing, or ``[]`` if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    hadoop = spark._jvm.org.apache.hadoop
    paths = hadoop.fs.FileUtil.stat2Paths(file_system.listStatus(hadoop_path))
    # Fetch one string, "{path,path}", to avoid a JVM round trip per path.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    parent = join(file_system.makeQualified(hadoop_path).toString(), "")
    return [entry[:-1] for entry in listing.split(parent)[1:]]


def stream(
    spark: SparkSession,
    reader: DataStreamReader,
    path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a directory or single file, reading each file once, oldest first, regardless of age.

    Each micro-batch reads all pending files unless limited by ``files_per_batch``.
    """
    reader = reader.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.isFile(hadoop_path):
        return reader.load(str(path))
    # The file source accepts a single file only as a glob pattern.
    directory, slash, name = str(path).rpartition("/")
    return reader.load(f"{directory}{slash}{{{name}}}")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
