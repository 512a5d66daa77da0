"""Schemas of the RSVP record and of every table that the jobs read."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_of(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``bases`` followed by ``fields``, all nullable."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def prune_schema(dtype: DataType, paths: Iterable[str]) -> DataType:
    """Prune a nested type to the given dotted ``paths``, descending into array elements."""
    if isinstance(dtype, ArrayType):
        return ArrayType(prune_schema(dtype.elementType, paths))
    tails_by_field: dict[str, list[str]] = {}
    for path in paths:
        head, _, tail = path.partition(".")
        tails_by_field.setdefault(head, []).append(tail)
    return struct_of(
        **{
            name: (
                dtype[name].dataType
                if "" in tails
                else prune_schema(dtype[name].dataType, tails)
            )
            for name, tails in tails_by_field.items()
        }
    )


GROUP_SCHEMA = struct_of(
    group_topics=ArrayType(struct_of(urlkey=STRING, topic_name=STRING)),
    group_city=STRING,
    group_country=STRING,
    group_id=LONG,
    group_name=STRING,
    group_lon=DOUBLE,
    group_urlname=STRING,
    group_state=STRING,
    group_lat=DOUBLE,
)
_RSVP_SCHEMA = struct_of(
    venue=struct_of(venue_name=STRING, lon=DOUBLE, lat=DOUBLE, venue_id=LONG),
    visibility=STRING,
    response=STRING,
    guests=INT,
    member=struct_of(member_id=LONG, photo=STRING, member_name=STRING),
    rsvp_id=LONG,
    mtime=LONG,
    event=struct_of(event_name=STRING, event_id=STRING, time=LONG, event_url=STRING),
)
RECORD_SCHEMA = struct_of(_RSVP_SCHEMA, group=GROUP_SCHEMA)

# A position uniquely identifies a message. Arrival order defines "first" and "last" across log
# partitions. RSVP order sorts by the member's modification time (nulls first), then by arrival.
POSITION_COLUMNS = ("log_partition", "log_offset")
ARRIVAL_ORDER = ("ingest_ts", *POSITION_COLUMNS)
RSVP_ORDER = ("mtime", *ARRIVAL_ORDER)

_ENVELOPE_SCHEMA = struct_of(log_partition=LONG, log_offset=LONG, ingest_ts=TIMESTAMP)
MESSAGE_SCHEMA = struct_of(_ENVELOPE_SCHEMA, value=STRING)
ARCHIVE_SCHEMA = struct_of(_ENVELOPE_SCHEMA, _RSVP_SCHEMA, host_group=GROUP_SCHEMA)
FEED_LINE_SCHEMA = struct_of(line_id=LONG, received_ts=TIMESTAMP, line_text=STRING)
ACTIVITY_SCHEMA = struct_of(
    event_id=STRING,
    group_name=STRING,
    country=STRING,
    state=STRING,
    topics=STRING,
    ingest_ms=LONG,
)

CITY_SCHEMA = struct_of(country=STRING, city=STRING)
CITY_GROUP_SCHEMA = struct_of(city=STRING, group_id=LONG, group_name=STRING)
EVENT_SCHEMA = struct_of(
    event_id=STRING,
    country=STRING,
    city=STRING,
    event_time=TIMESTAMP,
    event_name=STRING,
    group_name=STRING,
    group_topics=ArrayType(STRING),
)
GROUP_EVENT_SCHEMA = struct_of(struct_of(group_id=LONG), EVENT_SCHEMA)

LOOKUP_REQUEST_SCHEMA = struct_of(
    request_id=LONG,
    requested_ts=TIMESTAMP,
    route=STRING,
    text_arg=STRING,
    group_id=LONG,
)
REPORT_LINE_SCHEMA = struct_of(
    file_id=LONG, line_no=LONG, folder=STRING, written_ts=TIMESTAMP, line_text=STRING
)
PLACE_NAME_SCHEMA = struct_of(code=STRING, name=STRING)
