"""Secret detection using regexes for known credential formats and entropy for unknown ones.

The scan is a single column expression that runs row by row in the JVM, with no shuffle.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import printable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    element_at,
    exists,
    flatten,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from turnout.llm.columns import let, running_totals
from turnout.llm.corpus import null_to_empty

# Each known format has a search pattern and a validation pattern that every match must contain.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        r"""^[^:=]*[:=] *["']?[A-Za-z0-9+/_.=-]{6}""",
    ),
    "access": ("AKIA[A-Z0-9]{16,}", ""),
    "hex": ("[0-9a-f]{24,}", ""),
}
SECRET_KINDS = [*SECRET_PATTERNS, "entropy"]

# Sliding windows per aggregation. Keeps memory bounded even for multi-megabyte embedded files.
_CHUNK_SIZE = 256


@dataclass(frozen=True)
class CharacterClass:
    """Entropy detection settings for runs of characters matching ``members``.

    A run is flagged if any ``window`` consecutive characters reach ``min_bits`` per character.
    Runs shorter than the window are scored whole. Below ``shortest`` characters, ordinary
    identifiers have as few repeated characters as keys do, so entropy cannot distinguish them.
    """

    members: str
    window: int
    min_bits: float
    shortest: int = 16

    @property
    def alphabet(self) -> str:
        """The ASCII characters that the pattern ``members`` matches."""
        return "".join(re.findall(self.members, printable))

    @property
    def runs(self) -> str:
        """A regex matching maximal runs that are long enough to score."""
        return (
            f"(?<!{self.members}){self.members}{{{min(self.shortest, self.window)},}}"
        )

    def width(self, run: Column) -> Column:
        """Return the window size, capped at the length of ``run``."""
        return least(length(run), lit(self.window))

    def threshold(self, run: Column) -> Column:
        """Return ``min_bits``, scaled for short runs in proportion to their maximum entropy."""
        return self.min_bits * (log2(self.width(run)) / log2(lit(self.window)))


# Hexadecimal, upper-case Base32 or Base36, Base64, and lower-case Base32 or Base36. Nearly all
# random 32-character strings meet these thresholds.
CHARACTER_CLASSES = (
    CharacterClass("[a-f0-9A-F]", window=24, min_bits=3.0),
    CharacterClass("[A-Z0-9]", window=20, min_bits=3.6),
    CharacterClass("[a-zA-Z0-9+/_-]", window=24, min_bits=4.0),
    CharacterClass("[a-z0-9]", window=20, min_bits=3.6),
)

# Known false positives: strings that have high entropy but are not secrets.
ALLOW_LIST = (
    r"(?i)example|placeholder|changeme|redacted|dummy|xxxxxx",
    r"(?i)abcdefgh|01234567|12345678",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^[0-9]+$",
    # Single-case words, and identifiers or paths made of words.
    r"^[A-Z_/-]+$",
    r"^(?:[A-Z]?[a-z]{2,}+|[a-z]?[0-9]{0,4}[_/-])++[0-9]{0,4}$",
    # Identifiers made of words and one acronym.
    r"^_*+(?:[A-Z]?[a-z]{2,}+_?)*+[A-Z]{2,}+_?(?:[A-Z]?[a-z]{2,}+_?)*+$",
)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each document's ``doc_id`` and the ``spans`` that ``secret_spans`` finds in its text.

    Null or empty texts have no spans, and long texts are not truncated. Every input row produces
    one output row, including duplicates and rows with null ids. Other columns are ignored, and
    empty input returns no rows.
    """
    return docs.select(
        "doc_id",
        secret_spans(null_to_empty("text"), classes, allow_list).alias("spans"),
    )


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return an array of (``kind``, ``start``, ``end``) structs, sorted by start and kind.

    Offsets are in code points, and ``end`` is exclusive. Known formats are always reported and span
    the full match. Kind ``entropy`` is a maximal run of one character class that has a high-entropy
    window and matches no pattern in ``allow_list``.
    """

    def to_spans(matches: Column, kind: str) -> Column:
        rank = lit(SECRET_KINDS.index(kind)).alias("rank")
        return transform(
            matches,
            lambda m: struct(m["start"].alias("start"), rank, m["end"].alias("end")),
        )

    def find_pattern_spans(kind: str) -> Column:
        pattern, required = SECRET_PATTERNS[kind]
        return to_spans(
            F.filter(
                _find_match_spans(text, pattern), lambda m: m["value"].rlike(required)
            ),
            kind,
        )

    def find_entropy_spans(char_class: CharacterClass) -> Column:
        def is_secret(candidate: Column) -> Column:
            is_allowed = exists(
                array(
                    *(candidate["value"].rlike(pattern) for pattern in allow_list),
                    lit(False),
                ),
                lambda matched: matched,
            )
            return ~is_allowed & _has_high_entropy(candidate["value"], char_class)

        return to_spans(
            F.filter(_find_match_spans(text, char_class.runs), is_secret), "entropy"
        )

    def resolve_kind(span: Column) -> Column:
        kind = array(*map(lit, SECRET_KINDS))[span["rank"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    sorted_spans = sort_array(
        concat(
            *map(find_pattern_spans, SECRET_PATTERNS), *map(find_entropy_spans, classes)
        )
    )
    distinct_spans = let(
        sorted_spans,
        lambda spans: F.filter(spans, lambda s, i: ~s.eqNullSafe(get(spans, i - 1))),
    )
    return transform(distinct_spans, resolve_kind)


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a run's sliding windows.

    With counts ``c``, a window's entropy is ``log2(window) - sum(c * log2(c)) / window``. As the
    window slides, one character leaves and one enters, and each updates one count and one term.
    """
    window = char_class.window
    alphabet_size = len(char_class.alphabet)

    def build_window_events(symbols: Column) -> Column:
        """Emit each character's alphabet index when it enters the window, negated when it leaves."""

        def emit_events(symbol: Column, i: Column) -> Column:
            slide_events = array(-symbols[i - window], symbol)
            return when(i >= window, slide_events).otherwise(array(symbol))

        return flatten(transform(symbols, emit_events))

    def entropy_term(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def update_state(state: Column, event: Column) -> Column:
        counts, symbol = state["counts"], F.abs(event)
        old_count = element_at(counts, symbol)
        new_count = old_count + when(event > 0, 1).otherwise(-1)
        return make_state(
            concat(
                F.slice(counts, 1, symbol - 1),
                array(new_count),
                F.slice(counts, symbol + 1, alphabet_size),
            ),
            state["total"] + entropy_term(new_count) - entropy_term(old_count),
            # The window is full just before a character leaves and after the last event.
            when(event < 0, get_min_total(state)).otherwise(state["least"]),
        )

    def get_min_total(state: Column) -> Column:
        return least(state["least"], state["total"])

    symbols = transform(
        split(candidate, ""), lambda c: instr(lit(char_class.alphabet), c)
    )
    initial_state = make_state(
        array_repeat(lit(0), alphabet_size), lit(0.0), lit(math.inf)
    )
    min_total = aggregate(
        let(symbols, build_window_events), initial_state, update_state, get_min_total
    )
    width = char_class.width(candidate)
    return F.round(log2(width) - min_total / width, 6)


def _has_high_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Check whether any window meets the entropy threshold, scanning in chunks until one does."""

    def scan_chunks(data: Column) -> Column:
        def meets_threshold(start: Column) -> Column:
            chunk = substring(data, start, _CHUNK_SIZE + char_class.window - 1).cast(
                "string"
            )
            return peak_entropy(chunk, char_class) >= char_class.threshold(chunk)

        n_windows = length(data) - char_class.width(data) + 1
        return exists(sequence(lit(1), n_windows, lit(_CHUNK_SIZE)), meets_threshold)

    return let(candidate.cast("binary"), scan_chunks)


def _find_match_spans(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``start`` and ``end``, using cumulative gap and match lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = running_totals(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        matches = zip_with(
            values,
            ends,
            lambda value, end: struct(
                value.alias("value"),
                (end - length(value)).alias("start"),
                end.alias("end"),
            ),
        )
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)
