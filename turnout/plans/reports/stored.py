"""Parse stored report documents into rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    flatten,
    forall,
    get,
    inline,
    isnotnull,
    map_entries,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from turnout.functions.json_text import (
    evaluate_once,
    is_json_object,
    with_column_evaluated_once,
    parse_strict_json_object,
)
from turnout.functions.text import is_non_empty
from turnout.operators.keyed import last_by_key
from turnout.plans.reports.definitions import ALL_REPORTS, REPORTS, Report
from turnout.schemas import STRING, struct_of
from turnout.sources.dataset import load
from turnout.sources.reports import read_report_lines


def with_parsed_document(df: DataFrame, folder_col: str, json_col: str) -> DataFrame:
    """Add ``parsed`` by parsing ``json_col`` with the schema of the report in ``folder_col``.

    The struct has ``time_start``, ``time_end`` and ``entries``, one ``(entry_key, item, n)`` array
    per statistics entry. It is null if the folder is unknown or the JSON does not match the schema.
    """
    parse_exprs = [
        when(col(folder_col) == report.folder, _parse_document(report, col(json_col)))
        for report in ALL_REPORTS
    ]
    return with_column_evaluated_once(df, "parsed", coalesce(*parse_exprs))


def get_latest_documents(lines: DataFrame) -> DataFrame:
    """Parse each file's last non-empty line into ``parsed``, with no fallback to older reports."""
    last_lines = last_by_key(
        lines.filter(is_non_empty("line_text")), ["file_id"], ["line_no"]
    )
    return with_parsed_document(last_lines, "folder", "line_text")


def extract_report_rows(lines: DataFrame) -> DataFrame:
    """Flatten each file's report to one row per count or name, skipping unreadable reports."""
    documents = get_latest_documents(lines).select("file_id", "folder", "parsed.*")
    return documents.select("*", inline(flatten("entries"))).drop("entries")


def find_malformed_files(lines: DataFrame) -> DataFrame:
    """Return the files without a readable report, along with the failure reason."""
    flagged_lines = lines.withColumn("filled", is_non_empty("line_text"))
    last_lines = last_by_key(flagged_lines, ["file_id"], ["filled", "line_no"])
    reason = (
        when(~col("filled"), "empty")
        .when(~col("folder").isin(*REPORTS), "unknown_folder")
        .when(is_json_object(col("line_text")), "wrong_shape")
        .otherwise("malformed")
    )
    malformed = with_parsed_document(last_lines, "folder", "line_text").filter(
        col("parsed").isNull()
    )
    return malformed.select("file_id", "folder", reason.alias("reason"))


def read_document(spark: SparkSession, root: str, report: Report) -> DataFrame:
    """Read one report's raw JSON ``document`` under ``root``, as it would be served to clients."""
    documents = get_latest_documents(read_report_lines(spark, root, [report.folder]))
    return documents.filter(col("parsed").isNotNull()).select(
        col("line_text").alias("document")
    )


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """Read the report job's output under ``root`` as rows."""
    lines = read_report_lines(spark, root, REPORTS)
    return (
        extract_report_rows(lines).drop("file_id").withColumnRenamed("folder", "report")
    )


def read_stored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all report files retained from previous runs as rows."""
    return extract_report_rows(load(spark, data_dir, "report_lines").drop("written_ts"))


def unreadable_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained report files that cannot be served, along with the failure reason."""
    return find_malformed_files(
        load(spark, data_dir, "report_lines").drop("written_ts")
    )


def _parse_document(report: Report, json_text: Column) -> Column:
    statistics_type = ArrayType(MapType(STRING, report.figure_type))
    schema = struct_of(time_start=STRING, time_end=STRING, statistics=statistics_type)

    def parse_entry(entry: Column) -> Column:
        map_entry = get(map_entries(entry), 0)
        rows = transform(
            report.unfold(map_entry["value"]),
            lambda pair: struct(
                map_entry["key"].alias("entry_key"),
                pair["item"].alias("item"),
                pair["n"].alias("n"),
            ),
        )
        return when(size(entry) == 1, rows)

    def validate_document(document: Column) -> Column:
        labels = [document[name].alias(name) for name in ("time_start", "time_end")]
        return evaluate_once(
            transform(document["statistics"], parse_entry),
            lambda entries: when(
                forall(entries, isnotnull), struct(*labels, entries.alias("entries"))
            ),
        )

    return evaluate_once(parse_strict_json_object(json_text, schema), validate_document)
