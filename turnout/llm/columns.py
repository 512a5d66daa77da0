"""Array expressions that scale to the large arrays produced by long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    struct,
    transform,
    zip_with,
)

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def running_totals(values: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Each append copies the array, so the sums are computed in small blocks instead of a single fold.
    """

    def scan(numbers: Column, start: Column) -> Column:
        return aggregate(
            numbers,
            array(start),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_blocks(numbers: Column) -> Column:
        positions = sequence(lit(1), size(numbers) + 1, lit(_BLOCK_SIZE))
        return transform(positions, lambda pos: F.slice(numbers, pos, _BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        zero = lit(0).cast("long")
        totals = transform(
            blocks, lambda block: aggregate(block, zero, lambda acc, x: acc + x)
        )
        starts = F.slice(scan(totals, zero), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                starts,
                lambda block, start: F.slice(scan(block, start), 2, _BLOCK_SIZE),
            )
        )

    return let(let(values, split_blocks), scan_blocks)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open range ``[start, end)``."""
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def gaps(spans: Column, end: Column) -> Column:
    """Return the ranges in ``[0, end)`` outside ``spans``, whose starts and ends must ascend."""

    def find_gaps(sorted_spans: Column) -> Column:
        starts = concat(array(lit(0).cast("long")), sorted_spans["end"])
        ends = concat(sorted_spans["start"], array(end.cast("long")))
        return F.filter(
            zip_with(starts, ends, span), lambda gap: gap["start"] < gap["end"]
        )

    return let(spans, find_gaps)
