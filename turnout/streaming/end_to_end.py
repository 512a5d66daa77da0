"""End-to-end pipelines from the raw feed to the stored reports and to the serving tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from turnout.defaults import AS_OF
from turnout.plans.reports.documents import run_report_job
from turnout.plans.reports.stored import read_reports
from turnout.plans.serving import lookups
from turnout.plans.serving.tables import EVENTS_BY_ID, ServingStore
from turnout.sources import files
from turnout.sources.dataset import load, table_path
from turnout.sources.feed import Feed, NumberedFeed
from turnout.sources.log import FileLog
from turnout.sources.scratch import scratch_dir
from turnout.streaming.ingest import publish_feed, stage_activity
from turnout.streaming.serving import maintain_serving_tables


@dataclass(frozen=True)
class Deployment:
    """A feed and the root directory that holds every stage's output and checkpoint.

    Each call processes the data that has arrived since the previous call. Both pipelines can share
    one root, as they consume the same log independently.
    """

    spark: SparkSession
    feed: Feed
    root: str

    def update_reports(self, as_of: datetime) -> DataFrame:
        """Ingest the feed, stage activity CSV, build the three reports and return their rows."""
        activity_path = self._path("activity")
        reports_path = self._path("reports")
        checkpoint = self._path("checkpoints", "activity")
        stage_activity(self.spark, self._publish(), activity_path, None, checkpoint)
        run_report_job(self.spark, activity_path, reports_path, as_of)
        return read_reports(self.spark, reports_path)

    def update_tables(self) -> ServingStore:
        """Ingest the feed, update the four serving tables from the log and return their store."""
        tables_path = self._path("tables")
        checkpoint = self._path("checkpoints", "tables")
        maintain_serving_tables(self.spark, self._publish(), tables_path, checkpoint)
        return ServingStore(self.spark, tables_path)

    def _publish(self) -> FileLog:
        log = FileLog(self._path("log"))
        quarantine = self._path("quarantine", "feed")
        checkpoint = self._path("checkpoints", "feed")
        publish_feed(self.spark, self.feed, log, quarantine, checkpoint)
        return log

    def _path(self, *parts: str) -> str:
        return files.join(self.root, *parts)


def feed_to_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the report pipeline from the raw feed and return the stored reports as rows."""
    return (
        _create_deployment(spark, data_dir)
        .update_reports(as_of)
        .drop("time_start", "time_end")
    )


def feed_to_event_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving tables from the raw feed and run the event lookups against them."""
    events = (
        _create_deployment(spark, data_dir).update_tables().table(EVENTS_BY_ID).read()
    )
    return lookups.EVENT_LOOKUP.answer_all(
        events, load(spark, data_dir, "lookup_requests")
    )


def _create_deployment(spark: SparkSession, data_dir: str) -> Deployment:
    feed = NumberedFeed(table_path(data_dir, "feed_lines"))
    return Deployment(spark, feed, scratch_dir(spark, "deployment"))
