"""Build the reports and write them as JSON documents.

A document contains the hour labels ``time_start`` and ``time_end``, and ``statistics``, a list of
single-key objects: ``{country: n}``, ``{state: [names]}`` or ``{country: {topic: n}}``.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    to_json,
    transform,
    when,
)

from turnout.defaults import AS_OF, BACKFILL_DAY
from turnout.functions.clock import (
    HOUR_MS,
    ReportWindow,
    epoch_ms,
    floor_to,
    hour_label,
)
from turnout.functions.text import empty_to_null, list_length
from turnout.operators.keyed import union_all
from turnout.plans.reports.definitions import ALL_REPORTS, Report
from turnout.plans.reports.single import filter_to_window
from turnout.plans.reports.stored import read_reports, with_parsed_document
from turnout.session import run_concurrently
from turnout.sources import files
from turnout.sources.activity import read_activity_csv, write_activity_csv
from turnout.sources.dataset import load
from turnout.sources.reports import (
    read_hourly_documents,
    write_hourly_documents,
    write_report,
)
from turnout.sources.scratch import materialize, scratch_dir

# Placeholder for a missing country or state, since JSON keys cannot be null.
UNKNOWN_KEY = "unknown"


def build_report_documents(
    counts: DataFrame, window_ends_ms: range
) -> dict[str, DataFrame]:
    """Build one ``document`` per consecutive hour in ``window_ends_ms``, keyed by report folder.

    ``counts`` has the mention count ``n`` per ``report``, ``window_end_ms``, ``entry_key`` and
    ``item``, and is materialized once for all documents. Empty windows get empty ``statistics``.
    """
    counts = materialize(counts, "report-tallies")
    return {
        report.folder: _build_window_documents(report, counts, window_ends_ms)
        for report in ALL_REPORTS
    }


def document_key(key: Column | str) -> Column:
    """Convert a country or state to an ``entry_key``, using ``UNKNOWN_KEY`` if null or empty."""
    return coalesce(empty_to_null(key), lit(UNKNOWN_KEY)).alias("entry_key")


def write_documents(counts: DataFrame, output_dir: str, end_ms: int) -> None:
    """Write one document per report under ``output_dir``, overwriting previous runs."""
    documents = build_report_documents(counts, _hourly_range(end_ms, 1))
    run_concurrently(
        counts.sparkSession,
        [
            partial(write_report, df, files.join(output_dir, folder))
            for folder, df in documents.items()
        ],
    )


def write_reports(activity: DataFrame, output_dir: str, as_of: datetime) -> None:
    """Write the three reports for ``as_of`` using a single scan of the activity data."""
    end_ms = ReportWindow.before(as_of, 1).end_ms
    write_documents(
        _count_mentions_by_window(activity, _hourly_range(end_ms, 1)),
        output_dir,
        end_ms,
    )


def run_report_job(
    spark: SparkSession,
    activity_csv: str,
    output_dir: str,
    as_of: datetime,
    header: bool = False,
) -> None:
    """Run the hourly batch job: read the activity CSV and write the three reports."""
    write_reports(read_activity_csv(spark, activity_csv, header), output_dir, as_of)


def backfill_reports(activity: DataFrame, output_dir: str, day: date) -> str:
    """Write documents for all windows ending on ``day``; return the overwritten partition path."""
    window_ends_ms = _hourly_range(epoch_ms(day), 24)
    documents = build_report_documents(
        _count_mentions_by_window(activity, window_ends_ms), window_ends_ms
    )
    partition_dir = files.join(output_dir, f"day={day.isoformat()}")
    write_hourly_documents(union_all(documents.values()), partition_dir)
    return partition_dir


def run_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the staged activity to CSV, run the report job, and return its output as rows."""
    work_dir = scratch_dir(spark, "reports")
    csv_dir = files.join(work_dir, "activity")
    output_dir = files.join(work_dir, "reports")
    write_activity_csv(load(spark, data_dir, "staged_activity"), csv_dir, by_day=True)
    run_report_job(spark, csv_dir, output_dir, as_of)
    return read_reports(spark, output_dir)


def backfill_report_documents(
    spark: SparkSession, data_dir: str, day: date = BACKFILL_DAY
) -> DataFrame:
    """Backfill one day's hourly documents and return each with its entry count and total."""
    activity = load(spark, data_dir, "staged_activity")
    partition_dir = backfill_reports(activity, scratch_dir(spark, "documents"), day)
    documents = with_parsed_document(
        read_hourly_documents(spark, partition_dir), "report", "document"
    )
    total = aggregate(
        flatten("parsed.entries"),
        lit(0).cast("long"),
        lambda acc, row: acc + coalesce(row["n"], lit(1)),
    )
    return documents.select(
        "report",
        "window_end_ms",
        "parsed.time_start",
        "parsed.time_end",
        list_length("parsed.entries").alias("entries"),
        total.alias("total"),
        "document",
    )


def _hourly_range(start_ms: int, num_hours: int) -> range:
    return range(start_ms, start_ms + num_hours * HOUR_MS, HOUR_MS)


def _count_mentions_by_window(activity: DataFrame, window_ends_ms: range) -> DataFrame:
    """Count mentions per report, window, key and item.

    Each row belongs to a range of consecutive windows. Mentions are pre-aggregated by that range,
    so only the partial counts are exploded into the overlapping windows.
    """
    max_window_ms = max(report.hours for report in ALL_REPORTS) * HOUR_MS
    report_structs = [
        struct(
            lit(report.folder).alias("report"),
            lit(report.hours * HOUR_MS).alias("length_ms"),
            document_key(report.key),
            when(report.counts_row(), report.items()).alias("items"),
        )
        for report in ALL_REPORTS
    ]
    filtered = filter_to_window(
        activity, ReportWindow(window_ends_ms[0] - max_window_ms, window_ends_ms[-1])
    )
    ingest_ms = col("ingest_ms")
    first_end = greatest(floor_to(ingest_ms, HOUR_MS) + HOUR_MS, lit(window_ends_ms[0]))
    last_end = least(
        floor_to(ingest_ms + col("length_ms") - 1, HOUR_MS), lit(window_ends_ms[-1])
    )
    mentions = (
        filtered.select("ingest_ms", inline(array(*report_structs)))
        .withColumns({"first_end": first_end, "last_end": last_end})
        .filter(col("first_end") <= col("last_end"))
        .withColumn("item", explode("items"))
    )
    partial_counts = mentions.groupBy(
        "report", "entry_key", "item", "first_end", "last_end"
    ).count()
    window_end = explode(sequence("first_end", "last_end", lit(HOUR_MS)))
    return (
        partial_counts.withColumn("window_end_ms", window_end)
        .groupBy("report", "window_end_ms", "entry_key", "item")
        .agg(F.sum("count").alias("n"))
    )


def _build_window_documents(
    report: Report, counts: DataFrame, window_ends_ms: range
) -> DataFrame:
    """Build one document per window, collecting one aggregate per key rather than the raw rows."""
    aggregates = report.figures(
        counts.filter(col("report") == report.folder), "window_end_ms"
    )
    entries = aggregates.select(
        "window_end_ms", struct("entry_key", "figure").alias("entry")
    )
    all_windows = counts.sparkSession.range(
        window_ends_ms.start, window_ends_ms.stop, window_ends_ms.step, 1
    )
    sorted_entries = array_sort(
        collect_list("entry"),
        lambda a, b: when(a["entry_key"] < b["entry_key"], -1).otherwise(1),
    )
    statistics = transform(
        sorted_entries, lambda entry: create_map(entry["entry_key"], entry["figure"])
    )
    window_end = col("window_end_ms")
    document = struct(
        hour_label(window_end - report.hours * HOUR_MS).alias("time_start"),
        hour_label(window_end).alias("time_end"),
        statistics.alias("statistics"),
    )
    return (
        entries.unionByName(all_windows.toDF("window_end_ms"), allowMissingColumns=True)
        .groupBy("window_end_ms")
        .agg(to_json(document).alias("document"))
        .withColumn("report", lit(report.folder))
    )
