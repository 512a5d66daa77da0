"""Running headcounts per event, with retractions when members change their RSVP."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, struct

from turnout.functions.text import is_non_empty
from turnout.operators.keyed import last_by_key
from turnout.plans.ingest.facts import flatten
from turnout.schemas import RSVP_ORDER, INT, LONG, STRING, TIMESTAMP, struct_of
from turnout.sources import files
from turnout.sources.dataset import load_stream
from turnout.sources.scratch import cached, scratch_dir
from turnout.sources.tables import UpsertTable
from turnout.streaming.runner import foreach_batch_writer, run_streams

HEADCOUNT_FACTS = ("event_id", "member_id", "mtime", "response", "guests")

_RSVP_STATE_SCHEMA = struct_of(
    event_id=STRING,
    member_id=LONG,
    mtime=LONG,
    ingest_ts=TIMESTAMP,
    log_partition=LONG,
    log_offset=LONG,
    response=STRING,
    guests=INT,
)
_RSVP_STATE_KEY = ["event_id", "member_id"]
_TOTALS_SCHEMA = struct_of(
    event_id=STRING, going=LONG, declined=LONG, other_answers=LONG, headcount=LONG
)


@dataclass(frozen=True)
class Headcounts:
    """Each member's latest RSVP per event, and the totals derived from them.

    State is keyed by event and member, so large events do not cause skew. Each batch commits its
    totals and then its RSVPs under the same version. A batch interrupted between the two commits is
    rerun, and replaying a completed batch changes neither RSVPs nor totals.
    """

    spark: SparkSession
    root: str

    @property
    def answers(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            files.join(self.root, "answers"),
            _RSVP_STATE_SCHEMA,
            _RSVP_STATE_KEY,
        )

    @property
    def totals(self) -> UpsertTable:
        return UpsertTable(
            self.spark, files.join(self.root, "totals"), _TOTALS_SCHEMA, ["event_id"]
        )

    def read(self) -> DataFrame:
        """Read the totals as of the last completed batch."""
        return self.totals.read(self.answers.version())

    def compact(self) -> list[str]:
        """Compact the completed batches and return the obsolete directories."""
        version = self.answers.version()
        return self.totals.compact(version) + self.answers.compact(version)

    def apply(self, rsvps: DataFrame) -> None:
        """Apply a batch of possibly out-of-order RSVPs and upsert the affected events' totals."""
        version = self.answers.version()
        with (
            cached(last_by_key(rsvps, _RSVP_STATE_KEY, RSVP_ORDER)) as incoming,
            cached(
                _find_newer_rsvps(incoming, self.answers.read_matching(incoming))
            ) as updates,
        ):
            previous_totals = self.totals.read_matching(
                updates.select("event_id").distinct(), version
            )
            totals = (
                previous_totals.unionByName(_compute_deltas(updates))
                .groupBy("event_id")
                .sum()
            )
            self.totals.commit(totals.toDF(*_TOTALS_SCHEMA.names), version + 1)
            self.answers.commit(updates, version + 1)


def track_headcounts(
    facts: DataFrame, root: str, checkpoint: str, every: str | None = None
) -> None:
    """Maintain the headcounts under ``root`` from a stream of facts that may be out of order."""
    valid_facts = facts.filter(is_non_empty("event_id") & col("member_id").isNotNull())
    writer = foreach_batch_writer(
        valid_facts.select(*_RSVP_STATE_SCHEMA.names),
        lambda batch: Headcounts(batch.sparkSession, root).apply(batch),
    )
    run_streams({checkpoint: writer}, every)


def stream_event_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into a new table of headcounts, and return the table."""
    root = scratch_dir(spark, "headcounts")
    records = load_stream(spark, data_dir, "rsvps").withColumnRenamed(
        "host_group", "group"
    )
    track_headcounts(flatten(records), root, files.join(root, "checkpoint"))
    return Headcounts(spark, root).read()


def _find_newer_rsvps(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming RSVPs that are new or supersede an existing one, attached as ``replaced``."""
    replaced = struct(struct(*RSVP_ORDER).alias("order"), "response", "guests")
    existing = existing.select(*_RSVP_STATE_KEY, replaced.alias("replaced"))
    is_newer = col("replaced").isNull() | (struct(*RSVP_ORDER) > col("replaced.order"))
    return incoming.join(existing, _RSVP_STATE_KEY, "left").filter(is_newer)


def _compute_deltas(updates: DataFrame) -> DataFrame:
    """Compute deltas to the event totals, adding each new RSVP and retracting the replaced one."""
    additions = updates.select("event_id", "response", "guests", lit(1).alias("sign"))
    retractions = updates.filter(col("replaced").isNotNull()).select(
        "event_id", "replaced.response", "replaced.guests", lit(-1).alias("sign")
    )
    going = col("response").eqNullSafe("yes").cast("long")
    declined = col("response").eqNullSafe("no").cast("long")
    sign = col("sign")
    return additions.unionByName(retractions).select(
        "event_id",
        (sign * going).alias("going"),
        (sign * declined).alias("declined"),
        (sign * (1 - going - declined)).alias("other_answers"),
        (sign * (going + going * greatest("guests", lit(0)))).alias("headcount"),
    )
