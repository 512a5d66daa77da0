"""Heuristic quality filtering, with cutoffs calibrated on labels to bound the false rejection rate.

Cutoffs are computed first and then joined to the documents, so filtering does not shuffle text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from turnout.functions.json_text import with_column_evaluated_once
from turnout.llm.arrays import is_run_start, parent_indices
from turnout.llm.corpus import null_to_empty, map_text_batches
from turnout.llm.risk_control import Rule, certify_cutoffs
from turnout.llm.words import (
    Words,
    hash_ranges,
    is_space,
    mix64,
    hash_ngrams,
    newline_terminated_bytes,
    in_ascii_range,
)
from turnout.llm.workspace import materialize
from turnout.operators.skew import skew_safe_join

RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", lenient=1.0, strict=0.02),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", lenient=0.9, strict=0.3),
    Rule(
        "repeated_words", "try_divide(n_repeat_words, n_words)", lenient=0.5, strict=0.2
    ),
    Rule("long_words", "try_divide(word_chars, n_words)", lenient=20.0, strict=7.0),
    Rule("short_words", "try_divide(word_chars, n_words)", lenient=1.5, strict=3.5),
    Rule("capitals", "try_divide(n_capitals, word_chars)", lenient=0.7, strict=0.1),
    Rule("digits", "try_divide(n_digits, word_chars)", lenient=0.7, strict=0.15),
    # Ignore a single flagged word, since it may occur by chance.
    Rule(
        "flagged_words",
        "if(n_flagged > 1, n_flagged / n_words, 0)",
        lenient=0.1,
        strict=0.005,
    ),
)

SYMBOLS = b"#*$%&|<>"

_REPORTED_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_COUNT_COLUMNS = [*_REPORTED_COLUMNS, "n_lines", "n_capitals", "n_digits", "n_flagged"]

# A word is flagged if at least this number and this fraction of the texts containing it are toxic.
_MIN_TOXIC_TEXTS = 3
_MIN_TOXIC_FRACTION = 0.8

# Broadcast up to this many labelled ids, so calibration computes statistics only for their texts.
# Above the limit, statistics are computed for all texts and joined to the labels, with the same result.
_BROADCAST_LABELS = 1_000_000


@dataclass(frozen=True)
class QualityPolicy:
    """Quality rules and the false rejection guarantee their cutoffs must meet per ``stratum``.

    A third of the labelled documents form the design split, used to propose cutoffs; the rest are
    the holdout. The flagged-word lexicon is fitted on at most ``lexicon_rows`` design rows and has
    at most ``lexicon_words`` entries. With ``pool_small_strata``, strata with too few labels for
    their own guarantee share a pooled one; otherwise only the fixed rules apply to them.
    """

    rules: Sequence[Rule] = RULES
    stratum: str | None = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    pool_small_strata: bool = True
    lexicon_rows: int = 20_000
    lexicon_words: int = 20_000


@dataclass(frozen=True)
class QualityAssessment:
    """Per-document filter results and the per-stratum ``cutoffs`` that produced them."""

    verdicts: DataFrame
    cutoffs: DataFrame

    @property
    def report(self) -> DataFrame:
        """Text statistics, ``base_failed``, ``kept`` and ``broken_rules`` for each ``doc_id``."""
        return self.verdicts.select(
            "doc_id", *_REPORTED_COLUMNS, "base_failed", "kept", "broken_rules"
        )

    @property
    def kept(self) -> DataFrame:
        """The documents that pass the filter, with all their original columns."""
        return self.verdicts.where("kept").select("row.*")


def assess_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> QualityAssessment:
    """Evaluate each document against two fixed rules, then against the rules in ``policy``.

    The fixed rules reject texts with fewer than 50 words, or with over half of their words in
    repeated trigrams. The guarantee covers good documents that pass these rules. ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``; good means quality 1 and not toxic.

    Null or empty texts have no words and fail; long texts are not truncated. Null and empty stratum
    values form one separate stratum. A metric equal to its cutoff passes. Duplicate rows get the
    same result. If an id has several labels the worst is used, and null labels are ignored. Without
    labels only the fixed rules apply. Other columns are ignored; empty input returns no rows.
    """
    stratum = (
        null_to_empty(col("row")[policy.stratum].cast("string"))
        if policy.stratum
        else lit("")
    )
    rows = docs.select(struct("*").alias("row"))
    texts = rows.select("row", "row.doc_id", stratum.alias("stratum"), "row.text")
    doc_labels = materialize(_aggregate_labels(labels), "labels")
    id_hash = xxhash64(col("doc_id").cast("long"))
    in_design = pmod(id_hash, 3) == 0
    sampled_labels = (
        doc_labels.where(in_design).orderBy(id_hash).limit(policy.lexicon_rows)
    )
    examples = broadcast(materialize(sampled_labels, "examples"))
    lexicon = flagged_words(texts.join(examples, "doc_id"), policy.lexicon_words)

    base_failed = (col("n_words") < 50) | (2 * col("n_repeat_words") > col("n_words"))
    calibration_texts = texts.drop("row")
    if doc_labels.count() <= _BROADCAST_LABELS:
        calibration_texts = calibration_texts.join(
            broadcast(doc_labels), "doc_id", "left_semi"
        )
    passing_stats = materialize(
        measure(calibration_texts, lexicon).where(~base_failed), "measures"
    )
    labelled_stats = skew_safe_join(passing_stats, doc_labels, ["doc_id"])
    splits = labelled_stats.where(in_design), labelled_stats.where(~in_design)
    cutoffs = certify_cutoffs(
        *splits,
        policy.rules,
        policy.max_false_rejection,
        policy.confidence,
        policy.pool_small_strata,
    )

    violations = (
        when(rule.rejects(col("cutoffs")[rule.name]), rule.name)
        for rule in policy.rules
    )
    doc_stats = measure(texts, lexicon).withColumn("base_failed", base_failed)
    verdicts = (
        skew_safe_join(
            doc_stats, cutoffs.select("stratum", "cutoffs"), ["stratum"], "left"
        )
        .withColumn("broken_rules", array_compact(array(*violations)))
        .withColumn("kept", ~col("base_failed") & (F.size("broken_rules") == 0))
    )
    return QualityAssessment(verdicts, cutoffs)


def flagged_words(examples: DataFrame, max_words: int) -> list[str]:
    """Return words that occur mostly in ``toxic`` texts, by descending toxic document frequency."""
    words = array_distinct(regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0))
    occurrences = (
        examples.select("text", "toxic")
        .distinct()
        .select(explode(words).alias("word"), "toxic")
    )
    counts = occurrences.groupBy("word").agg(
        count_if("toxic").alias("toxic"), count("*").alias("all")
    )
    min_toxic_count = greatest(lit(_MIN_TOXIC_TEXTS), col("all") * _MIN_TOXIC_FRACTION)
    toxic_words = counts.where(col("toxic") >= min_toxic_count).orderBy(
        desc("toxic"), "word"
    )
    return [row.word for row in toxic_words.limit(max_words).collect()]


def measure(texts: DataFrame, lexicon: Sequence[str] = ()) -> DataFrame:
    """Replace ``text`` with the count columns the rules use. Null text is treated as empty."""
    lexicon_hashes = np.unique(Words.terms(pa.array([" ".join(lexicon)])).hashes)

    def count_batch(batch: pa.Array) -> pa.Array:
        counts = _count(batch, pd.Index(lexicon_hashes))
        return pa.StructArray.from_arrays(
            [counts[name] for name in _COUNT_COLUMNS], _COUNT_COLUMNS
        )

    counts = map_text_batches(
        "text", count_batch, ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    )
    return with_column_evaluated_once(texts, "counts", counts).select(
        *texts.drop("text").columns, "counts.*"
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    is_toxic = F.max("toxic").eqNullSafe(1)
    is_good = (F.min("quality") == 1) & ~is_toxic
    return (
        labels.groupBy("doc_id")
        .agg(is_good.alias("good"), is_toxic.alias("toxic"))
        .dropna()
    )


def _count(texts: pa.Array, lexicon: pd.Index) -> dict[str, np.ndarray]:
    data, bounds = newline_terminated_bytes(texts)
    in_word = ~is_space(data)
    words = Words.runs(data, bounds, in_word)
    terms = Words.terms(texts)
    lines = _hash_nonblank_lines(data, bounds, in_word)

    def count_per_text(mask: np.ndarray, offsets: np.ndarray = bounds) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    is_utf8_continuation = data >> 6 == 0b10
    return {
        "n_words": words.counts,
        "word_chars": np.diff(bounds) - count_per_text(~in_word | is_utf8_continuation),
        "n_symbols": count_per_text(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": count_per_text(
            pd.Index(lines.hashes + _per_text_salts(lines)).duplicated(), lines.bounds
        ),
        "n_repeat_words": count_per_text(_repeated_ngram_mask(words), words.bounds),
        "n_lines": lines.counts,
        "n_capitals": count_per_text(in_ascii_range(data, "A", "Z")),
        "n_digits": count_per_text(in_ascii_range(data, "0", "9")),
        "n_flagged": count_per_text(
            lexicon.get_indexer(terms.hashes) >= 0, terms.bounds
        ),
    }


def _hash_nonblank_lines(
    data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray
) -> Words:
    ends = np.flatnonzero(data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.logical_or.reduceat(in_word, starts)
    starts, ends = starts[has_word], ends[has_word]
    return Words(hash_ranges(data, starts, ends), np.searchsorted(starts, bounds))


def _per_text_salts(words: Words) -> np.ndarray:
    """Return a per-text salt for each word, so equal hashes from different texts do not match."""
    return np.repeat(mix64(np.arange(len(words.counts), dtype=np.uint64)), words.counts)


def _repeated_ngram_mask(words: Words, size: int = 3) -> np.ndarray:
    text_indices = parent_indices(words.counts)
    starts = np.flatnonzero(text_indices[: 1 - size] == text_indices[size - 1 :])
    ngram_hashes = hash_ngrams(words.hashes + _per_text_salts(words), size)[starts]
    sorted_hashes = np.sort(ngram_hashes)
    repeated_starts = starts[
        pd.Index(ngram_hashes).isin(sorted_hashes[~is_run_start(sorted_hashes)])
    ]
    mask = np.zeros(len(text_indices), bool)
    mask[repeated_starts[:, None] + np.arange(size)] = True
    return mask
