"""Profiling of the fields and JSON types present in the unvalidated log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    from_json,
    map_entries,
    regexp_replace,
    reverse,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType

from turnout.functions.clock import ingest_ms
from turnout.functions.json_text import STRING_TAG, evaluate_once, is_json_object
from turnout.schemas import STRING
from turnout.sources.dataset import load
from turnout.sources.scratch import materialize

# Patterns for a well-formed JSON string (after its opening quote) and a well-formed JSON number.
_UNESCAPED_CHARS = r'[^"\\\x00-\x1f]*'
_ESCAPE = r'\\(?:["\\/bfnrt]|u\p{XDigit}{4})'
_STRING_REST = f'(?>{_UNESCAPED_CHARS}(?:{_ESCAPE}{_UNESCAPED_CHARS})*+)"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+(?![.eE])"

# Resumes where the last match ended, skips keys and punctuation (group 1), and matches the next
# string or number. Group 2 captures a string's opening quote.
_NEXT_VALUE = rf'\G((?:[^"\d-]+|"{_STRING_REST}\s*+:)*+)(?:("){_STRING_REST}|{_NUMBER})'


def profile_fields(messages: DataFrame) -> DataFrame:
    """Return the record count and first-seen time per field path (up to depth 2) and JSON type.

    Messages are grouped by JSON shape first, so only the distinct shapes are parsed.
    """
    shape_counts = messages.groupBy(_json_shape(col("value")).alias("shape")).agg(
        count("*").alias("records"), F.min(ingest_ms()).alias("first_seen_ms")
    )
    shapes = materialize(shape_counts, "record-shapes").filter(
        is_json_object(col("shape"))
    )
    fields = shapes.select("*", explode(_extract_fields(col("shape"))).alias("field"))
    profile = fields.groupBy("field.path", "field.json_type").agg(
        F.sum("records").alias("records"), F.min("first_seen_ms").alias("first_seen_ms")
    )
    share = col("records") / shapes.agg(F.sum("records")).scalar()
    return profile.select(
        "path", "json_type", "records", share.alias("share"), "first_seen_ms"
    )


def record_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the full log to detect schema drift: missing, new and incorrectly typed fields."""
    return profile_fields(load(spark, data_dir, "rsvp_log"))


def _json_shape(text: Column) -> Column:
    """Replace every number in the JSON text with 0 and every string value with a tagged 0.

    Replacement stops at the first malformed token, so the shape is valid JSON only if the input is.
    """
    return regexp_replace(text, _NEXT_VALUE, f"$1$2{STRING_TAG}0$2")


def _extract_fields(shape: Column) -> Column:
    def build_field(path: Column, entry: Column) -> Column:
        return struct(path.alias("path"), _json_type(entry["value"]).alias("json_type"))

    def flatten_entry(parent: Column) -> Column:
        nested_fields = transform(
            _entries(parent["value"]),
            lambda child: build_field(
                concat_ws(".", parent["key"], child["key"]), child
            ),
        )
        parent_field = array(build_field(parent["key"], parent))
        return coalesce(concat(parent_field, nested_fields), parent_field)

    # A key containing a dot can collide with a nested path; deduplicate so a record counts once.
    return array_distinct(flatten(transform(_entries(shape), flatten_entry)))


def _entries(shape: Column) -> Column:
    """Return a JSON object's ``(key, value)`` entries, keeping the last of any duplicate keys."""

    def deduplicate_keys(entries: Column) -> Column:
        reversed_keys = reverse(entries["key"])
        return F.filter(
            entries,
            lambda entry, pos: pos + array_position(reversed_keys, entry["key"])
            == size(entries),
        )

    parsed_entries = map_entries(from_json(shape, MapType(STRING, STRING)))
    return when(shape.rlike(r"^\s*\{"), evaluate_once(parsed_entries, deduplicate_keys))


def _json_type(shape: Column) -> Column:
    return (
        when(shape.isNull(), "null")
        .when(shape.startswith(STRING_TAG), "string")
        .when(shape.startswith("{"), "object")
        .when(shape.startswith("["), "array")
        .when(shape.isin("true", "false"), "boolean")
        .otherwise("number")
    )
