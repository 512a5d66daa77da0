"""Deduplicate boilerplate lines across documents, such as menus, footers and cookie notices."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    inline,
    isnull,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from turnout.llm.columns import let
from turnout.llm.corpus import Corpus, null_to_empty, join_text_metadata
from turnout.llm.workspace import materialize, stored_briefly
from turnout.operators.skew import skew_safe_join

_WHITE_SPACE = " \t\n\v\f\r"

# Use two 64-bit hashes, because a single one would have collisions across 10^11 lines.
_HASH_COLUMNS = ["high", "low"]


def dedup_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Deduplicate lines across documents.

    Returns one row per document with ``doc_id``, ``n_lines`` (before deduplication),
    ``n_dropped`` and the remaining ``text``.

    Text is split on newlines, and lines are compared after trimming ASCII whitespace and
    lowercasing A-Z. A normalized line with at least ``min_length`` characters that occurs in at
    least ``min_documents`` documents is dropped from all but the first of them. Repeats within a
    document do not count towards the threshold.

    Null or empty text counts as one empty line, and text with all lines dropped becomes empty.
    Long text is not truncated. Duplicate rows and rows with a null ID are treated as later
    documents. Other columns are ignored, and empty input returns no rows.
    """
    deduplicated = _remove_duplicate_lines(Corpus.of(docs), min_documents, min_length)
    return deduplicated.select("row.doc_id", "n_lines", "n_dropped", "text")


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Deduplicate lines as in ``dedup_lines``, preserving all input columns.

    Documents with no dropped lines are unchanged. Those reduced to only whitespace are removed as
    duplicates. For the rest, ``n_chars`` is recomputed if present.
    """
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    is_unchanged = col("n_dropped") == 0
    has_content = btrim("text", lit(_WHITE_SPACE)) != ""
    retained_docs = _remove_duplicate_lines(
        Corpus.of(docs), min_documents, min_length
    ).filter(is_unchanged | has_content)
    return retained_docs.select(
        inline(array(when(is_unchanged, col("row")).otherwise(updated_row)))
    )


def _remove_duplicate_lines(
    corpus: Corpus, min_documents: int, min_length: int
) -> DataFrame:
    """Find duplicate lines by aggregating only hashes and positions, then rebuild text per row."""
    with stored_briefly(_hash_lines(corpus.texts, min_length), "lines") as line_hashes:
        line_stats = line_hashes.groupBy(*_HASH_COLUMNS).agg(
            count_distinct("key").alias("documents"), F.min("key").alias("keeper")
        )
        shared_lines = materialize(
            line_stats.filter(col("documents") >= min_documents), "shared-lines"
        )
        duplicates = skew_safe_join(line_hashes, shared_lines, _HASH_COLUMNS).filter(
            col("key") != col("keeper")
        )
        dropped_positions = materialize(
            duplicates.groupBy("key").agg(collect_list("pos").alias("dropped")),
            "losses",
        )

    def rebuild_text(lines: Column) -> Column:
        retained_positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(retained_positions, lambda pos: lines[pos]), "\n")

    text = null_to_empty("row.text")
    deduplicated_text = when(isnull("dropped"), text).otherwise(
        let(split(text, "\n"), rebuild_text)
    )
    return join_text_metadata(corpus.rows, dropped_positions).select(
        "row",
        size(split(text, "\n")).cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        deduplicated_text.alias("text"),
    )


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    lines = texts.select("key", posexplode(split("text", "\n")).alias("pos", "line"))
    trimmed = btrim("line", lit(_WHITE_SPACE))
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    lowercased = when(
        F.length(trimmed) == octet_length(trimmed), lower(trimmed)
    ).otherwise(translate(trimmed, ascii_uppercase, ascii_lowercase))
    normalized = lines.filter(F.length(trimmed) >= min_length).select(
        "key", "pos", lowercased.alias("line")
    )
    high = xxhash64("line")
    low = xxhash64(lit(1), "line")
    return normalized.select("key", "pos", high.alias("high"), low.alias("low"))
