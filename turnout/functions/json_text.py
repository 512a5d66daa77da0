"""Strict parsing of unvalidated JSON strings, built on ``from_json``.

By default, ``from_json`` is too permissive for a raw feed in two ways:

* It stops after the first value, so it accepts two concatenated messages. To detect this, the
  input is wrapped in an array with a trailing *sentinel* object, which must parse as the second
  element. The sentinel's field name is random so that the input cannot spoof it.
* It fills a string field with the raw JSON of any value, so ``true`` and ``"true"`` are
  indistinguishable. Where that matters, strings are *tagged* with a leading space before parsing.
"""

import secrets
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    lit,
    ltrim,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from turnout.schemas import BOOLEAN, STRING, struct_of

STRING_TAG = " "

_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"
_CORRUPT_RECORD_COLUMN = "__turnout_fault__"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Matches a newline-delimited value that looks like an object, an array, a boolean, or a number
# reformatted by the parser.
_OTHER_TYPE_PATTERN = (
    r'(?s)\n(?:[{\[].*[}\]]|true|false|-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")\n'
)

# Captures the text before the next unquoted number, then the number. Assumes no escaped quotes.
_NEXT_NUMBER_PATTERN = r'\G((?:"[^"]*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'


def is_json_object(json_col: Column) -> Column:
    """Check that ``json_col`` is exactly one valid JSON object. Never null; decodes no fields."""
    expected_flags = array(
        *(
            struct(lit(flag).cast(BOOLEAN).alias(_SENTINEL_FIELD))
            for flag in (None, True)
        )
    )
    return _parse_with_sentinel(json_col, struct_of())[_SENTINEL_FIELD].eqNullSafe(
        expected_flags
    )


def parse_strict_json_object(json_col: Column, schema: StructType) -> Column:
    """Parse a JSON object, returning null if it is malformed or any field violates ``schema``."""
    return evaluate_once(
        _parse_with_sentinel(json_col, schema),
        lambda envelope: when(
            _is_valid_parse(envelope),
            _extract_payload(envelope).dropFields(_SENTINEL_FIELD),
        ),
    )


def with_json_object(
    df: DataFrame, col_name: str, json_col: Column, schema: StructType
) -> DataFrame:
    """Parse ``json_col`` into ``col_name``, which is null unless the input is one JSON object.

    A value of the wrong JSON type becomes null without affecting other fields, except that an
    unquoted number in a string field is kept as a string. Duplicate keys use the last value.

    Clean input is parsed once. The field-by-field fallback runs only after a parse error or when a
    string value may have been coerced from another JSON type.
    """
    envelope = col(col_name)
    string_values = concat_ws(
        "\n", lit(""), *_string_fields(_extract_payload(envelope), schema), lit("")
    )
    is_clean = _is_valid_parse(envelope) & ~string_values.rlike(_OTHER_TYPE_PATTERN)
    fallback = _convert_json_value(
        _tag_strings(ltrim(json_col, lit(" \t\r\n"))), _add_sentinel_field(schema)
    )
    parsed = when(is_clean, _extract_payload(envelope)).when(
        is_json_object(json_col), fallback
    )
    df = with_column_evaluated_once(
        df.withColumn(col_name, _parse_with_sentinel(json_col, schema)),
        col_name,
        parsed,
    )
    return df.withColumn(col_name, col(col_name).dropFields(_SENTINEL_FIELD))


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream filters.

    Catalyst inlines a projected expression into each filter on it, but never across a generator.
    """
    return df.withColumn(col_name, expr).withColumn(col_name, explode(array(col_name)))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once even if ``func`` references it repeatedly."""
    return transform(array(expr), lambda x: func(x))[0]


def _add_sentinel_field(schema: StructType) -> StructType:
    return struct_of(schema, **{_SENTINEL_FIELD: BOOLEAN})


def _parse_with_sentinel(json_col: Column, schema: StructType) -> Column:
    envelope_json = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        json_col,
        lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    envelope_schema = struct_of(
        **{
            _SENTINEL_FIELD: ArrayType(_add_sentinel_field(schema)),
            _CORRUPT_RECORD_COLUMN: STRING,
        }
    )
    return from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)


def _is_valid_parse(envelope: Column) -> Column:
    values = envelope[_SENTINEL_FIELD]
    return (
        envelope[_CORRUPT_RECORD_COLUMN].isNull()
        & (size(values) == 2)
        & get(values, 1)[_SENTINEL_FIELD]
    )


def _extract_payload(envelope: Column) -> Column:
    return get(envelope[_SENTINEL_FIELD], 0)


def _string_fields(value: Column, data_type: DataType) -> Iterator[Column]:
    if data_type == STRING:
        yield value
    elif isinstance(data_type, ArrayType):
        yield from _string_fields(value, data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _string_fields(value[field.name], field.dataType)


def _tag_strings(json_col: Column) -> Column:
    """Prefix every JSON string, including keys, with ``STRING_TAG``.

    Numbers become untagged strings to preserve their original formatting.
    """
    # Rewrite these two escapes as Unicode escapes so that every remaining quote delimits a string.
    for character in ("\\", '"'):
        json_col = replace(
            json_col, lit(f"\\{character}"), lit(f"\\u{ord(character):04x}")
        )
    # A tag after a closing quote is insignificant whitespace.
    tagged_json = replace(json_col, lit('"'), lit(f'"{STRING_TAG}'))
    return regexp_replace(tagged_json, _NEXT_NUMBER_PATTERN, '$1"$2"')


def _convert_json_value(raw_value: Column, data_type: DataType) -> Column:
    """Convert a raw JSON value with tagged strings to ``data_type``, or null on a type mismatch."""
    if isinstance(data_type, StructType):
        tagged_fields = {STRING_TAG + field.name: field for field in data_type}

        def convert_fields(parsed: Column) -> Column:
            return struct(
                *(
                    _convert_json_value(parsed[key], field.dataType).alias(field.name)
                    for key, field in tagged_fields.items()
                )
            )

        raw_fields = from_json(
            raw_value, struct_of(**dict.fromkeys(tagged_fields, STRING))
        )
        return when(
            raw_value.startswith("{"), evaluate_once(raw_fields, convert_fields)
        )
    if isinstance(data_type, ArrayType):
        elements = when(
            raw_value.startswith("["), from_json(raw_value, ArrayType(STRING))
        )
        return transform(
            elements,
            lambda element: _convert_json_value(element, data_type.elementType),
        )
    number = when(raw_value.rlike(r"^[\d-]"), raw_value).try_cast(data_type)
    if data_type == STRING:
        return when(
            raw_value.startswith(STRING_TAG), substr(raw_value, lit(2))
        ).otherwise(number)
    return number
