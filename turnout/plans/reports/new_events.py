"""The three reports computed over newly created events instead of RSVP rows.

Records have no creation time, so the ingest time of an event's first RSVP in the full history is
used. Unlike the RSVP reports, these keep names intact and treat the window start as inclusive.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, coalesce, col, count, explode, lit

from turnout.defaults import AS_OF
from turnout.functions.clock import ReportWindow, timestamp_literal
from turnout.functions.text import is_non_empty
from turnout.operators.keyed import first_by_key, union_all
from turnout.plans.ingest.facts import load_facts
from turnout.plans.ingest.places import with_state_name
from turnout.plans.reports.definitions import (
    ACTIVITY_REPORT,
    TOP_TOPIC_REPORT,
    US_GROUPS_REPORT,
    Report,
    count_mentions,
)
from turnout.plans.reports.documents import document_key, write_documents
from turnout.plans.reports.stored import read_reports
from turnout.schemas import ARRIVAL_ORDER
from turnout.sources.dataset import load
from turnout.sources.scratch import materialize, scratch_dir


def find_new_events(facts: DataFrame, window: ReportWindow, *columns: str) -> DataFrame:
    """Return ``ingest_ts`` and ``columns`` from the first RSVP of each new event in the window.

    Detail columns are read only within the window. Earlier history is scanned only for event ids.
    """
    events = facts.filter(is_non_empty("event_id"))
    ingest_ts = col("ingest_ts")
    start = timestamp_literal(window.start_ms)
    end = timestamp_literal(window.end_ms)
    window_rsvps = events.filter((ingest_ts >= start) & (ingest_ts < end))
    first_rsvps = first_by_key(
        window_rsvps.select("event_id", *ARRIVAL_ORDER, *columns), ["event_id"]
    )
    prior_event_ids = events.filter(ingest_ts < start).select("event_id").distinct()
    return first_rsvps.join(prior_event_ids, "event_id", "left_anti").select(
        "ingest_ts", *columns
    )


def count_new_events(facts: DataFrame, window: ReportWindow) -> DataFrame:
    """Count new events per country."""
    return (
        find_new_events(facts, window, "country")
        .groupBy("country")
        .agg(count("*").alias("n"))
    )


def list_posting_groups(
    facts: DataFrame, states: DataFrame, window: ReportWindow
) -> DataFrame:
    """List the names of groups with new events per US state, including the full state name."""
    events = find_new_events(facts, window, "country", "state", "group_name")
    mentions = events.filter(
        (col("country") == "us") & col("group_name").isNotNull()
    ).select(col("state").alias("entry_key"), col("group_name").alias("item"))
    state_groups = with_state_name(
        US_GROUPS_REPORT.result(count_mentions(mentions)), states
    )
    return state_groups.select("state", "state_name", "group_count", "group_names")


def get_top_new_event_topics(facts: DataFrame, window: ReportWindow) -> DataFrame:
    """Return the most frequent topic among each country's new events."""
    mentions = find_new_events(facts, window, "country", "group_topics").select(
        col("country").alias("entry_key"), explode("group_topics").alias("item")
    )
    return TOP_TOPIC_REPORT.result(
        count_mentions(mentions.filter(col("item").isNotNull()))
    )


def write_new_event_reports(
    facts: DataFrame, states: DataFrame, output_dir: str, as_of: datetime
) -> None:
    """Write the three new-event reports as documents in a single pass over the history.

    States are keyed by full name, falling back to the state code.
    """
    window = ReportWindow.before(as_of, ACTIVITY_REPORT.hours)
    events = find_new_events(
        facts, window, "country", "state", "group_name", "group_topics"
    )
    events = materialize(with_state_name(events, states), "new-events")

    def select_mentions(
        report: Report, key: Column, item: Column, condition: Column
    ) -> DataFrame:
        window_start = timestamp_literal(
            ReportWindow.before(as_of, report.hours).start_ms
        )
        return events.filter(condition & (col("ingest_ts") >= window_start)).select(
            lit(report.folder).alias("report"), document_key(key), item.alias("item")
        )

    country = col("country")
    group_name = col("group_name")
    match_all = lit(True)
    state = coalesce("state_name", "state")
    topic = explode(array_compact("group_topics"))
    all_mentions = union_all(
        [
            select_mentions(
                ACTIVITY_REPORT, country, lit(None).cast("string"), match_all
            ),
            select_mentions(
                US_GROUPS_REPORT,
                state,
                group_name,
                (country == "us") & group_name.isNotNull(),
            ),
            select_mentions(TOP_TOPIC_REPORT, country, topic, match_all),
        ]
    )
    counts = count_mentions(all_mentions, "report").withColumn(
        "window_end_ms", lit(window.end_ms)
    )
    write_documents(counts, output_dir, window.end_ms)


def run_new_event_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the new-event reports and return the stored documents as rows."""
    output_dir = scratch_dir(spark, "new-event-reports")
    facts = load_facts(spark, data_dir)
    states = load(spark, data_dir, "state_names")
    write_new_event_reports(facts, states, output_dir, as_of)
    return read_reports(spark, output_dir)


def new_events_by_country(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, hours: int = 6
) -> DataFrame:
    """Count newly created events per country in the report window before ``as_of``."""
    return count_new_events(
        load_facts(spark, data_dir), ReportWindow.before(as_of, hours)
    )


def posting_groups_by_state(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, hours: int = 3
) -> DataFrame:
    """List the groups that posted new events per US state in the report window before ``as_of``."""
    facts = load_facts(spark, data_dir)
    states = load(spark, data_dir, "state_names")
    return list_posting_groups(facts, states, ReportWindow.before(as_of, hours))


def top_event_topic_by_country(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, hours: int = 6
) -> DataFrame:
    """Return the top topic per country in the report window, counting each new event once."""
    return get_top_new_event_topics(
        load_facts(spark, data_dir), ReportWindow.before(as_of, hours)
    )
