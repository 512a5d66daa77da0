"""Builders for small test inputs. All names and records in the tests are synthetic."""

import json
import os
import time
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnout import schemas
from turnout.functions.clock import epoch_ms
from turnout.plans.ingest.facts import flatten
from turnout.sources.dataset import TABLE_SCHEMAS, table_path

_offsets = count()


def parse_utc_datetime(text: str) -> datetime:
    """Parse an ISO string as a UTC datetime. Time-only values default to the date 2024-01-01."""
    datetime_text = text if "-" in text else f"2024-01-01 {text}"
    return datetime.fromisoformat(datetime_text).replace(tzinfo=UTC)


def parse_epoch_ms(text: str) -> int:
    """Parse ``text`` with ``parse_utc_datetime`` and return epoch milliseconds."""
    return epoch_ms(parse_utc_datetime(text))


@dataclass(frozen=True)
class Rsvp:
    """A test RSVP with its ingestion time. Offsets increase in creation order."""

    at: str = "08:00"
    event_id: str | None = "e1"
    event_name: str | None = "Hike"
    event_time: int | None = 1000
    group_id: int | None = 1
    group_name: str | None = "Pals"
    country: str | None = "us"
    state: str | None = "OR"
    city: str | None = "Bend"
    topics: Sequence[str | None] | None = ("Hiking",)
    response: str | None = "yes"
    guests: int | None = 0
    member_id: int | None = 1
    rsvp_id: int | None = None
    mtime: int | None = None
    venue: dict | None = None
    partition: int = 0
    offset: int = field(default_factory=lambda: next(_offsets))

    def record(self) -> dict:
        """Return the RSVP as a nested record in the feed's format."""
        topics = (
            None
            if self.topics is None
            else [{"topic_name": name} for name in self.topics]
        )
        event = {
            "event_id": self.event_id,
            "event_name": self.event_name,
            "time": self.event_time,
        }
        return {
            "venue": self.venue,
            "response": self.response,
            "guests": self.guests,
            "member": {"member_id": self.member_id},
            "rsvp_id": self.rsvp_id,
            "mtime": self.mtime,
            "event": event,
            "group": {
                "group_topics": topics,
                "group_city": self.city,
                "group_country": self.country,
                "group_id": self.group_id,
                "group_name": self.group_name,
                "group_state": self.state,
            },
        }

    def message(self) -> dict:
        """Return the RSVP as a message log row."""
        return self._envelope() | {"value": json.dumps(self.record())}

    def archived(self) -> dict:
        """Return the RSVP as an archive row."""
        record = self.record()
        return self._envelope() | {"host_group": record.pop("group")} | record

    def line(self) -> dict:
        """Return the RSVP as a feed line."""
        text = json.dumps(self.record())
        return {
            "line_id": self.offset,
            "received_ts": parse_utc_datetime(self.at),
            "line_text": text,
        }

    def _envelope(self) -> dict:
        position = {"log_partition": self.partition, "log_offset": self.offset}
        return position | {"ingest_ts": parse_utc_datetime(self.at)}


def raw_message(value: str | None, at: str = "08:00") -> dict:
    """Build a message log row with an arbitrary payload."""
    return Rsvp(at).message() | {"value": value}


def raw_line(text: str, at: str = "08:00") -> dict:
    """Build a feed line with arbitrary text."""
    return Rsvp(at).line() | {"line_text": text}


def activity_row(at: str | None = "08:00", **columns: str | None) -> dict:
    """Build an activity table row, overriding the defaults with ``columns``."""
    defaults = {
        "event_id": "e1",
        "group_name": "Pals",
        "country": "us",
        "state": "OR",
        "topics": "A",
    }
    return defaults | columns | {"ingest_ms": at and parse_epoch_ms(at)}


def create_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using Arrow to avoid Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_facts_df(spark: SparkSession, rsvps: Iterable[Rsvp]) -> DataFrame:
    """Create a flattened facts DataFrame from the given RSVPs."""
    archive_df = create_dataframe(
        spark, [rsvp.archived() for rsvp in rsvps], schemas.ARCHIVE_SCHEMA
    )
    return flatten(archive_df.withColumnRenamed("host_group", "group"))


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write the given tables to ``folder`` and return its path. Other tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), table_path(str(folder), name)
        )
    return str(folder)


def add_stream_file(
    folder: Path, rows: Iterable[dict], schema: StructType, days_old: int = 0
) -> str:
    """Add a Parquet file to a streaming source directory, by default with the latest mtime."""
    folder.mkdir(exist_ok=True)
    file_index = len(list(folder.iterdir()))
    path = folder / f"part-{file_index:04d}.parquet"
    pq.write_table(_to_arrow_table(rows, schema), path)
    mtime = time.time() - 1000 + file_index - days_old * 86_400
    os.utime(path, (mtime, mtime))
    return str(folder)


def _to_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
