"""Test strict JSON parsing against Python's json module on valid and corrupted records."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StructType

from tests.builders import Rsvp, create_dataframe, parse_epoch_ms, raw_message
from tests.compare import assert_same_rows, collect_sorted_rows
from turnout import schemas
from turnout.functions.json_text import is_json_object, with_json_object
from turnout.plans.audits.fields import profile_fields

# All inputs in this file are synthetic, and most are intentionally corrupted.
INVALID_JSON_OBJECTS = [
    None,
    "",
    " \t",
    "null",
    "12",
    '"{}"',
    "[]",
    '[{"rsvp_id": 1}]',
    "{oops",
    '{"rsvp_id": 1',
    '{"rsvp_id": 1}}',
    '{"rsvp_id": 1,}',
    '{"rsvp_id": 01}',
    '{"rsvp_id": NaN}',
    "{'rsvp_id': 1}",
    '{"rsvp_id": 1} x',
    '{"rsvp_id": 1}{"rsvp_id": 2}',
    '{"rsvp_id": 1},{"rsvp_id": 2}',
    '{"rsvp_id": 1}]}',
    '{"a": 1}],"b":[{}',
    '{"rsvp_id":1},{"__turnout_seal__":true}]} junk',
    '{"unknown": "raw\nnewline"}',
    '{"unknown": "\\x"}',
    '{"unknown": [1, 2}',
    "<html>503</html>",
]
EDGE_CASE_OBJECTS = [
    "{}",
    ' \n{ "rsvp_id" : 1 }\r\n',
    '\t\r\n {"rsvp_id": 1, "guests": "two"}',
    '{"rsvp_id": 1, "rsvp_id": 2}',
    '{"rsvp_id": 1, "rsvp_id": "x"}',
    '{"rsvp_id": "x", "rsvp_id": 3}',
    '{"event": {"event_id": "a", "time": 5}, "event": {"event_name": "b"}}',
    '{"event": {"event_id": 7, "event_id": null}, "event.event_id": null}',
    '{"r\\u0065sponse": "y\\/es \\u0022 \\\\u0022 \\\\\\"", "guests": "1"}',
    '{"a:": ["b:", ":c", -1.5e3], "response": "\\":", "": {"": ""}}',
]
FUZZ_VALUES = [
    None,
    True,
    False,
    0,
    -17,
    2**40,
    2**70,
    1.5,
    "",
    " ",
    "12",
    " 12",
    "true",
    "null",
    "NaN",
    '{"a": 1}',
    "[1]",
    "[Online] Talk",
    ["line\nbreak", "\N{LINE SEPARATOR}"],
    'say "hi" \\',
    "é\n湖🧶",
    [],
    {},
    [1, None, {"topic_name": "x"}, [], "y", {"topic_name": {"deep": 1}}],
    {"event_id": 1, "group_id": [2]},
]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(11)
    fuzzed_texts = []
    for _ in range(1500):
        venue = {"venue_id": 5, "lat": 1.25, "lon": -3}
        record = _mutate_value(
            Rsvp(venue=venue, topics=["A", 'B "b"'], rsvp_id=9).record(), rng
        )
        ensure_ascii = rng.choice([True, False])
        indent = rng.choice([None, None, 1])
        text = json.dumps(record, ensure_ascii=ensure_ascii, indent=indent)
        pos = rng.randrange(len(text))
        fuzzed_texts.append(
            rng.choice([text] * 6 + [text[:pos], text[:pos] + text[pos + 1 :]])
        )
    # Exclude lone surrogates: they have no UTF-8 encoding, so the expected result is undefined.
    encodable_texts = [
        text for text in fuzzed_texts if "\\ud" not in ascii(_parse_json_object(text))
    ]
    return INVALID_JSON_OBJECTS + EDGE_CASE_OBJECTS + encodable_texts


def test_is_json_object_requires_single_well_formed_object(spark, texts):
    df = create_dataframe(spark, enumerate(texts), "at int, text string")
    is_valid = dict(df.select("at", is_json_object(col("text"))).collect())
    assert is_valid == {
        i: _parse_json_object(text) is not None for i, text in enumerate(texts)
    }
    assert not any(is_valid[i] for i in range(len(INVALID_JSON_OBJECTS)))


@pytest.mark.parametrize(
    "schema",
    [
        schemas.RECORD_SCHEMA,
        schemas.prune_schema(schemas.RECORD_SCHEMA, ["event.event_id"]),
    ],
)
def test_type_mismatch_nulls_only_affected_field(spark, texts, schema):
    df = create_dataframe(spark, enumerate(texts), "at int, text string")
    for row in with_json_object(df, "record", col("text"), schema).collect():
        assert row.asDict(recursive=True)["record"] == _conform_to_type(
            _parse_json_object(row.text), schema
        ), row.text


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark):
    numbers = ["12345678.0", "1.50", "-1e3", "2E+400", "0.1234567890123456789", "7"]
    rows = [
        (f'{{"response": "1.50 \\"2", "event": {{"event_id":{n}, "time": 5}}}}',)
        for n in numbers
    ]
    parsed_df = with_json_object(
        create_dataframe(spark, rows, "text string"),
        "r",
        col("text"),
        schemas.RECORD_SCHEMA,
    )
    result = collect_sorted_rows(
        parsed_df, "r.event.event_id", "r.event.time", "r.response"
    )
    assert result == [(number, 5, '1.50 "2') for number in sorted(numbers)]


def test_field_profile_counts_each_path_and_type(spark, texts):
    records = [
        record for record in map(_parse_json_object, texts) if record is not None
    ]
    counts = Counter(field for record in records for field in _extract_fields(record))
    profile_df = profile_fields(
        create_dataframe(spark, map(raw_message, texts), schemas.MESSAGE_SCHEMA)
    )
    expected = [
        (*field, n, n / len(records), parse_epoch_ms("08:00"))
        for field, n in counts.items()
    ]
    assert_same_rows(collect_sorted_rows(profile_df), expected)


def _mutate_value(value, rng):
    if rng.random() < 0.06:
        return rng.choice(FUZZ_VALUES)
    if isinstance(value, dict):
        return {
            key: _mutate_value(item, rng)
            for key, item in value.items()
            if rng.random() > 0.05
        }
    return (
        [_mutate_value(item, rng) for item in value]
        if isinstance(value, list)
        else value
    )


def _parse_json_object(text):
    try:
        value = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _conform_to_type(value, data_type):
    if isinstance(data_type, StructType):
        if not isinstance(value, dict):
            return None
        return {
            field.name: _conform_to_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return (
            [_conform_to_type(item, data_type.elementType) for item in value]
            if type(value) is list
            else None
        )
    if data_type == schemas.STRING:
        return str(value) if type(value) in (str, int, float) else None
    if data_type == schemas.DOUBLE:
        return float(value) if type(value) in (int, float) else None
    bits = 31 if data_type == schemas.INT else 63
    return value if type(value) is int and -(2**bits) <= value < 2**bits else None


def _extract_fields(record):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    fields = set()
    for key, value in record.items():
        fields.add((key, type_names.get(type(value), "number")))
        for nested_key, nested_value in (
            value.items() if isinstance(value, dict) else ()
        ):
            fields.add(
                (f"{key}.{nested_key}", type_names.get(type(nested_value), "number"))
            )
    return fields
