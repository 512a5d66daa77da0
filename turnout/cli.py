"""Command-line interface with one subcommand per job, for a scheduler or ``spark-submit``.

Each command is a function that takes a SparkSession and options defined centrally in ``OPTIONS``.
Cluster configuration is left to ``spark-submit`` and ``spark-defaults.conf``.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from turnout.plans.ingest.activity import backfill_activity, import_activity_csv
from turnout.plans.ingest.archive import archive_messages, replay
from turnout.plans.ingest.facts import load_archive, load_facts, parse_valid_facts
from turnout.plans.reports.definitions import REPORTS
from turnout.plans.reports.documents import backfill_reports, write_reports
from turnout.plans.reports.hourly_counts import HourlyCounts
from turnout.plans.reports.new_events import write_new_event_reports
from turnout.plans.reports.stored import read_document
from turnout.plans.serving.lookups import ROUTES, run_lookup
from turnout.plans.serving.repair import repair
from turnout.plans.serving.tables import (
    EVENTS_BY_ID,
    ServingStore,
    build_archive_candidates,
)
from turnout.queries import QUERIES
from turnout.sources.activity import (
    read_activity_csv,
    read_partitioned_activity,
    stream_activity_csv,
)
from turnout.sources.dataset import load
from turnout.sources.feed import Feed, NumberedFeed, TextFeed
from turnout.sources.log import StartPosition, open_log
from turnout.streaming import first_seen
from turnout.streaming.end_to_end import Deployment
from turnout.streaming.headcounts import HEADCOUNT_FACTS, Headcounts, track_headcounts
from turnout.streaming.ingest import publish_feed, stage_activity, tail_log
from turnout.streaming.reports import publish_bursts, publish_report
from turnout.streaming.serving import maintain_serving_tables

STORES = {
    "tables": ServingStore,
    "hourly-counts": HourlyCounts,
    "announcements": first_seen.announcements,
    "clean-log": first_seen.clean_log,
    "headcounts": Headcounts,
}


def publish(
    spark: SparkSession,
    feed: str,
    log: str,
    quarantine: str,
    checkpoint: str,
    numbered: bool = False,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Publish feed lines from the landing directory to the log."""
    source = _create_feed(feed, numbered, files_per_batch)
    publish_feed(spark, source, open_log(log), quarantine, checkpoint, every)


def stage(
    spark: SparkSession,
    log: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Flatten log messages to activity CSV."""
    stage_activity(
        spark, open_log(log, files_per_batch), output, quarantine, checkpoint, every
    )


def tail(
    spark: SparkSession,
    log: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Copy new messages, starting from the current end of the log."""
    tail_log(spark, open_log(log), output, checkpoint, every)


def load_tables(
    spark: SparkSession,
    log: str,
    tables: str,
    checkpoint: str,
    start: StartPosition = "earliest",
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Incrementally update the four serving tables from the log."""
    maintain_serving_tables(
        spark, open_log(log, files_per_batch), tables, checkpoint, start, every
    )


def reports(
    spark: SparkSession,
    activity: str,
    output: str,
    as_of: datetime | None = None,
    layout: str = "csv",
) -> None:
    """Write the three hourly reports, overwriting the previous output."""
    write_reports(
        _read_activity(spark, activity, layout), output, as_of or datetime.now(UTC)
    )


def new_event_reports(
    spark: SparkSession, data: str, output: str, as_of: datetime | None = None
) -> None:
    """Write the three reports on newly created events from the archive."""
    facts_df = load_facts(spark, data)
    states_df = load(spark, data, "state_names")
    write_new_event_reports(facts_df, states_df, output, as_of or datetime.now(UTC))


def update(
    spark: SparkSession,
    feed: str,
    root: str,
    as_of: datetime | None = None,
    numbered: bool = False,
) -> None:
    """Run the pipeline end to end, from landed feed files to serving tables and reports."""
    deployment = Deployment(spark, _create_feed(feed, numbered), root)
    deployment.update_tables()
    deployment.update_reports(as_of or datetime.now(UTC))


def lookup(
    spark: SparkSession, tables: str, route: str, argument: str | None = None
) -> None:
    """Run a lookup against the serving tables and print the result as JSON lines."""
    _print_json(run_lookup(ServingStore(spark, tables), route, argument))


def show_report(spark: SparkSession, root: str, report: str) -> None:
    """Print a stored report document."""
    _print_lines(read_document(spark, root, REPORTS[report]))


def build_tables(spark: SparkSession, data: str, tables: str) -> None:
    """Load the full archive into the four serving tables in one batch."""
    ServingStore(spark, tables).insert(
        build_archive_candidates(load_facts(spark, data))
    )


def repair_tables(spark: SparkSession, tables: str) -> None:
    """Backfill the serving tables from each other and print events with an unresolved group."""
    _print_json(repair(ServingStore(spark, tables)).filter(~col("inserted")))


def compact(spark: SparkSession, root: str, store: str = "tables") -> None:
    """Compact a job's incremental writes and print the directories that can then be deleted."""
    for obsolete_dir in STORES[store](spark, root).compact():
        print(obsolete_dir)


def archive(spark: SparkSession, log: str, output: str, quarantine: str) -> None:
    """Decode the full log into a new archive of typed records."""
    archive_messages(open_log(log).read(spark), output, quarantine)


def replay_archive(spark: SparkSession, data: str, log: str) -> None:
    """Replay the archive into a new log."""
    replay(load_archive(spark, data), open_log(log))


def derive_activity(
    spark: SparkSession, data: str, output: str, day: date | None = None
) -> None:
    """Backfill the date-partitioned activity table from the archive, for one day or all days."""
    backfill_activity(load_facts(spark, data), output, day)


def import_activity(
    spark: SparkSession,
    activity: str,
    output: str,
    quarantine: str,
    header: bool = False,
) -> None:
    """Import activity CSV files into the date-partitioned activity table."""
    import_activity_csv(spark, activity, output, quarantine, header)


def past_reports(
    spark: SparkSession, activity: str, output: str, day: date, layout: str = "csv"
) -> None:
    """Backfill the three reports for every hour of a past day."""
    backfill_reports(_read_activity(spark, activity, layout), output, day)


def hourly_counts(
    spark: SparkSession, log: str, output: str, every: str | None = None
) -> None:
    """Update the hourly counts per country with new log messages."""
    HourlyCounts(spark, output).follow(open_log(log), every)


def live_report(
    spark: SparkSession,
    report: str,
    activity: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Stream activity CSV and append each report window when it closes."""
    publish_report(
        REPORTS[report], stream_activity_csv(spark, activity), output, checkpoint, every
    )


def bursts(
    spark: SparkSession,
    activity: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Stream activity CSV and append each RSVP burst after it ends."""
    publish_bursts(stream_activity_csv(spark, activity), output, checkpoint, every)


def announce(
    spark: SparkSession,
    log: str,
    tables: str,
    data: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Announce events that are not yet in the serving tables. Start this before load-tables."""
    known_events_df = ServingStore(spark, tables).table(EVENTS_BY_ID).read()
    countries_df = load(spark, data, "country_names")
    first_seen.announce_new_events(
        open_log(log), known_events_df, countries_df, output, checkpoint, every
    )


def clean_log(
    spark: SparkSession,
    log: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Write a deduplicated copy of the log, dropping resent RSVPs."""
    first_seen.deduplicate_messages(spark, open_log(log), output, checkpoint, every)


def headcounts(
    spark: SparkSession,
    log: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Incrementally update each event's headcount from the log."""
    responses_df = parse_valid_facts(open_log(log).stream(spark), *HEADCOUNT_FACTS)
    track_headcounts(responses_df, output, checkpoint, every)


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query and write the result to a new Parquet directory or print JSON lines."""
    result_df = QUERIES[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        _print_json(result_df)


COMMANDS = (
    publish,
    stage,
    tail,
    load_tables,
    reports,
    new_event_reports,
    update,
    lookup,
    show_report,
    build_tables,
    repair_tables,
    compact,
    archive,
    replay_archive,
    derive_activity,
    import_activity,
    past_reports,
    hourly_counts,
    live_report,
    bursts,
    announce,
    clean_log,
    headcounts,
    query,
)


def _start(text: str) -> StartPosition:
    return text if text in ("earliest", "latest") else datetime.fromisoformat(text)


OPTIONS = {
    "activity": {"help": "folder of activity rows"},
    "argument": {"help": "the country, event id, city or group id to look up"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "time of the run, in UTC unless it names a zone (default: now)",
    },
    "checkpoint": {"help": "folder in which this job alone keeps its progress"},
    "data": {"help": "data folder with one <table>.parquet per table"},
    "day": {"type": date.fromisoformat, "help": "UTC day as YYYY-MM-DD"},
    "every": {
        "help": "keep running with this interval, such as '1 minute' (default: run once)"
    },
    "feed": {"help": "folder in which the feed lands as files of JSON lines"},
    "files_per_batch": {
        "type": int,
        "help": "work off a backlog in batches of so many files",
    },
    "header": {
        "action": "store_true",
        "help": "the CSV files start with a header line",
    },
    "layout": {
        "choices": ("csv", "csv-with-header", "days"),
        "help": "how activity is stored",
    },
    "log": {
        "help": "folder of the log, or kafka://host:port/topic?connector.option=value"
    },
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
    "numbered": {
        "action": "store_true",
        "help": "the feed is Parquet with numbered lines",
    },
    "output": {"help": "folder to write to"},
    "quarantine": {"help": "folder for what cannot be read"},
    "report": {
        "choices": REPORTS,
        "help": "activity, US groups or top topic, in this order",
    },
    "root": {"help": "folder below which the job's outputs lie"},
    "route": {"choices": ROUTES, "help": "the lookup to answer"},
    "start": {
        "type": _start,
        "help": "earliest, latest or a time; matters on the first run only",
    },
    "store": {
        "choices": STORES,
        "help": "what lies below the root (default: the serving tables)",
    },
    "tables": {"help": "folder of the serving tables"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subparser per command. Parameters without a default are required."""
    parser = argparse.ArgumentParser(
        prog="turnout", description="Spark jobs for a feed of RSVPs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{_to_kebab_case(parameter.name)}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("turnout").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"turnout {_to_kebab_case(command.__name__)}"
    ).getOrCreate()
    command(spark, **options)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _create_feed(path: str, numbered: bool, files_per_batch: int | None = None) -> Feed:
    return (NumberedFeed if numbered else TextFeed)(path, files_per_batch)


def _read_activity(spark: SparkSession, path: str, layout: str) -> DataFrame:
    if layout == "days":
        return read_partitioned_activity(spark, path)
    return read_activity_csv(spark, path, header=layout == "csv-with-header")


def _print_json(df: DataFrame) -> None:
    options = {"ignoreNullFields": "false", "timeZone": "UTC"}
    _print_lines(df.select(to_json(struct("*"), options)))


def _print_lines(lines_df: DataFrame) -> None:
    for (line,) in lines_df.toLocalIterator():
        print(line)
