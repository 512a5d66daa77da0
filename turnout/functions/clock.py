"""UTC time arithmetic on epoch milliseconds, independent of the session's time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    when,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Reports exclude the latest full hour to allow for late-arriving data.
GRACE_HOURS = 1

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MAX_TIMESTAMP_MS = (2**63 - 1) // 1000


def epoch_ms(dt: datetime | date) -> int:
    """Convert a datetime or date (at midnight) to epoch milliseconds. Naive values are UTC."""
    if not isinstance(dt, datetime):
        dt = datetime.combine(dt, time())
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=UTC)
    return (dt - _EPOCH) // timedelta(milliseconds=1)


def timestamp_literal(ms: int) -> Column:
    """Return a timestamp literal that allows predicate pushdown in comparisons."""
    return timestamp_millis(lit(ms))


def to_timestamp(ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    return when(ms.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), timestamp_millis(ms))


def ingest_ms() -> Column:
    """Return the log's ingestion timestamp in whole epoch milliseconds."""
    return unix_millis("ingest_ts")


def floor_to(value: Column, unit: int) -> Column:
    """Round ``value`` down to a multiple of ``unit``."""
    return value - pmod(value, lit(unit))


def utc_date(ms: Column) -> Column:
    """Return the UTC date of ``ms``."""
    return date_from_unix_date((floor_to(ms, DAY_MS) / DAY_MS).try_cast("int"))


def hour_of_day(ms: Column) -> Column:
    """Return the UTC hour of ``ms``, from 0 to 23."""
    return (pmod(ms, lit(DAY_MS)) / HOUR_MS).cast("int")


def hour_label(ms: Column) -> Column:
    """Format the UTC hour for report documents without a date or zero padding, e.g. ``4:00``."""
    return concat(hour_of_day(ms).cast("string"), lit(":00"))


@dataclass(frozen=True)
class ReportWindow:
    """A time window aligned to hour boundaries."""

    start_ms: int
    end_ms: int

    @classmethod
    def before(cls, as_of: datetime, hours: int) -> "ReportWindow":
        """Return the ``hours``-hour window for a run at ``as_of``. At 11:30, it ends at 10:00."""
        if hours < 1:
            raise ValueError(f"a report covers at least one hour, not {hours}")
        end_ms = (epoch_ms(as_of) // HOUR_MS - GRACE_HOURS) * HOUR_MS
        return cls(end_ms - hours * HOUR_MS, end_ms)

    def previous(self) -> "ReportWindow":
        """Return the immediately preceding window of the same length."""
        return ReportWindow(2 * self.start_ms - self.end_ms, self.start_ms)

    def strictly_holds(self, ms: Column) -> Column:
        """Return whether ``ms`` is within the window, excluding both boundaries."""
        return (ms > self.start_ms) & (ms < self.end_ms)
