"""Column expressions for cleaning and formatting names and topic lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    sort_array,
    split,
)

# Delimiters for topics in an activity row and for array elements in a flattened result.
TOPIC_SEPARATOR = ", "
LIST_SEPARATOR = "|"


def is_non_empty(col_name: str) -> Column:
    """Return a predicate for non-null, non-empty strings. Whitespace counts as non-empty."""
    return col(col_name) != ""


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null, matching CSV reader behavior."""
    return nullif(text, lit(""))


def remove_quotes(text: Column | str) -> Column:
    """Remove all double quotes from ``text``."""
    return replace(text, lit('"'))


def normalize_text(text: Column | str) -> Column:
    """Lowercase ``text`` and remove quotes and whitespace. Return null if the result is empty."""
    return empty_to_null(lower(regexp_replace(text, "[\\s\"']", "")))


def join_topics(topics: Column | str) -> Column:
    """Join topics for an activity row and remove double quotes. Return null if empty."""
    return empty_to_null(remove_quotes(array_join(topics, TOPIC_SEPARATOR)))


def split_topics(text: Column | str) -> Column:
    """Split a topic string without trimming. Names containing the separator are split too."""
    return split(text, TOPIC_SEPARATOR)


def distinct_topics(topics: Column | str) -> Column:
    """Return distinct, non-empty topics sorted by code point, or an empty array for null input."""
    valid_topics = array_except(topics, array(lit(""), lit(None)))
    return coalesce(sort_array(valid_topics), array())


def join_list(items: Column | str) -> Column:
    """Join non-null array elements. An empty array becomes an empty string; null stays null."""
    return array_join(items, LIST_SEPARATOR)


def list_length(items: Column | str) -> Column:
    """Return the array length, including null elements, or null for a null array."""
    return array_size(items).cast("long")
