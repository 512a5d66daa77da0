"""Detect each file's licence from its own text or from the nearest ancestor's licence file."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from turnout.llm.columns import let
from turnout.llm.corpus import null_to_empty
from turnout.llm.license_passages import PassageFinder, find_anchor_phrases, windows
from turnout.llm.license_templates import ALL_RIGHTS_RESERVED_ID, default_templates
from turnout.llm.workspace import materialize
from turnout.operators.skew import skew_safe_join, repartition_by_keys

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]*(\.\d)?)?(\.(txt|md|rst|lesser))?$"
)

# Templates are broadcast, so their total size is capped. The full SPDX list is about 5 MB.
MAX_TEMPLATE_BYTES = 32 << 20

# Copyright holder names do not identify the licence and would only lower the similarity score.
_COPYRIGHT_HOLDER_PATTERN = (
    r"copyright *(\(c\)|©|\d{4})[^\n]*?(?=all rights|licen|released|\n|$)"
)
_TERM_PATTERN = r"[a-z]+|\d+(\.\d)?"


class _TemplateIndex(NamedTuple):
    postings: DataFrame
    unknown_idf: float
    passages: PassageFinder


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.6
) -> DataFrame:
    """Detect the licence of each file.

    ``files`` must have ``doc_id``, ``path`` (slash-separated) and ``text``. Returns one row per
    file with ``doc_id``, ``path``, ``license``, ``origin``, ``cosine`` and ``stated_in``.
    ``origin`` is one of header, license_file, inherited or none.

    A file matches the template with the highest TF-IDF cosine similarity to any of its lines, or
    to a window around an anchor phrase, which may fall within a line or span several. For licence
    files, a full-text match takes priority. In other files, a single shared term, such as the
    German "mit", is not a match. "All rights reserved" applies only if nothing else matches. An
    unmatched file inherits from the licence file in its own folder or the nearest ancestor, even
    if that file is also unmatched, because an unrecognized licence still applies.

    Ties are broken by identifier, then path, in ascending order. Null or empty text matches
    nothing, and long text is not truncated. A file with a null path inherits nothing. Duplicate
    rows each get a result, other columns are ignored, and empty input returns no rows.
    """
    templates = (
        default_templates(files.sparkSession) if templates is None else templates
    )
    index = _build_template_index(templates, min_cosine)
    scanned = materialize(_extract_notices(files, index.passages), "notices")
    matches = _find_best_matches(scanned, index, min_cosine)
    file_licenses = materialize(
        scanned.drop("notices").join(matches, "file", "left"), "stated"
    )

    has_own_license = col("is_license_file") | col("license").isNotNull()
    effective_license = when(has_own_license, _license_declaration()).otherwise(
        col("inherited")
    )
    origin = (
        when(col("is_license_file"), "license_file")
        .when(has_own_license, "header")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return skew_safe_join(
        file_licenses, _resolve_inherited_licenses(file_licenses), ["folder"], "left"
    ).select(
        "doc_id",
        "path",
        effective_license["license"].alias("license"),
        origin.alias("origin"),
        effective_license["cosine"].alias("cosine"),
        effective_license["path"].alias("stated_in"),
    )


def _build_template_index(templates: DataFrame, min_cosine: float) -> _TemplateIndex:
    """Build a TF-IDF index of the templates for join-based scoring and passage extraction."""
    templates = templates.select("license", "text").dropna().distinct()
    n_templates, total_bytes = templates.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    if (total_bytes or 0) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"the templates have {total_bytes} bytes, and may have {MAX_TEMPLATE_BYTES}"
        )

    normalized = templates.select(
        xxhash64("license", "text").alias("template"),
        "license",
        _strip_copyright_holders(lower("text")).alias("text"),
    )
    doc_frequency = count("*").over(Window.partitionBy("term"))
    term_stats = _compute_term_frequencies(normalized).withColumn(
        "idf", 1 + log((1 + n_templates) / (1 + doc_frequency))
    )
    template_weight = _l2_normalize(col("tf") * col("idf"), "template").alias("theirs")
    n_terms = count("*").over(Window.partitionBy("template")).alias("n_terms")
    weighted = term_stats.select(
        "term", "idf", "template", "license", template_weight, n_terms
    )
    postings = materialize(weighted, "templates")

    weights = collect_list(struct("term", "idf", "theirs")).alias("weights")
    tokenized = normalized.select(
        "template",
        _extract_terms(col("text")).alias("words"),
        _extract_terms(lower("license")).alias("identifier"),
    )
    rows = tokenized.join(
        postings.groupBy("template").agg(weights), "template"
    ).collect()
    unknown_idf = 1 + math.log(1 + n_templates)
    return _TemplateIndex(
        postings, unknown_idf, PassageFinder(rows, unknown_idf, min_cosine)
    )


def _extract_notices(files: DataFrame, passage_finder: PassageFinder) -> DataFrame:
    """Extract each file's candidate ``notices``: its full text, then each line that may match.

    The full-text entry is null unless the file is a licence file or has windows to score.
    """

    def build_notices(lines: Column) -> Column:
        def build_full_texts(stripped_terms: Column, anchors: Column) -> Column:
            # Stripping a copyright holder can also remove a notice later on the same line.
            has_lost_anchors = (
                size(array_except(anchors, find_anchor_phrases(stripped_terms))) > 0
            )
            needs_full_text = col("is_license_file") | (size(anchors) > 0)
            return when(
                needs_full_text,
                array(stripped_terms, when(has_lost_anchors, col("terms"))),
            )

        full_texts = let(
            find_anchor_phrases(col("terms")),
            lambda anchors: let(
                flatten(lines),
                lambda stripped_terms: build_full_texts(stripped_terms, anchors),
            ),
        )
        candidate_lines = F.filter(lines, lambda line: passage_finder.may_match(line))
        candidates = concat(coalesce(full_texts, array(lit(None))), candidate_lines)
        return array_distinct(
            transform(candidates, lambda terms: array_join(terms, " "))
        )

    texts = files.select(
        "doc_id",
        "path",
        "text",
        null_to_empty("path").rlike(LICENSE_FILE_PATTERN).alias("is_license_file"),
        _extract_terms(lower(null_to_empty("text"))).alias("terms"),
    )
    lines = transform(
        split(_strip_copyright_holders(lower("text")), "\n"), _extract_terms
    )
    return passage_finder.with_reachable(texts).select(
        monotonically_increasing_id().alias("file"),
        "doc_id",
        "path",
        regexp_extract("path", "(?s)^.*/", 0).alias("folder"),
        "is_license_file",
        when(size("reachable") > 0, let(lines, build_notices)).alias("notices"),
    )


def _strip_copyright_holders(text: Column) -> Column:
    return regexp_replace(text, _COPYRIGHT_HOLDER_PATTERN, " ")


def _extract_terms(text: Column) -> Column:
    # Expand "v2" to "version 2"; otherwise a window ends before it and matches the wrong version.
    normalized = regexp_replace(text, r"v(?=\d)(?<![a-z]v)", "version ")
    return regexp_extract_all(normalized, lit(_TERM_PATTERN), 0)


def _compute_term_frequencies(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``term`` with its log-scaled term frequency ``tf``."""
    group_cols = texts.drop("text").columns
    terms = texts.select(
        *group_cols, explode(_extract_terms(col("text"))).alias("term")
    )
    return terms.groupBy(*group_cols, "term").agg((1 + log(count("*"))).alias("tf"))


def _l2_normalize(weight: Column, *partition_cols: str) -> Column:
    return weight / sqrt(
        F.sum(weight * weight).over(Window.partitionBy(*partition_cols))
    )


def _find_best_matches(
    scanned: DataFrame, index: _TemplateIndex, min_cosine: float
) -> DataFrame:
    """Return the best ``license`` and its ``cosine`` for each ``file`` that has a match.

    Most files repeat one of a few notices with a different copyright holder, so each distinct
    wording is scored once and the result is joined back to its files by hash.
    """
    exploded = scanned.select(
        "file", "is_license_file", posexplode("notices").alias("notice", "text")
    )
    notices = exploded.dropna(subset="text").withColumn("wording", sha2("text", 256))
    wordings = repartition_by_keys(
        notices.select("wording", "text").distinct(), "wording"
    )
    wording_matches = materialize(
        _nearest_templates(wordings, index, min_cosine), "wordings"
    )
    matches = skew_safe_join(notices.drop("text"), wording_matches, ["wording"])
    valid_matches = matches.filter(col("is_license_file") | ~col("is_lone_word"))
    is_whole_file = col("is_license_file") & (col("notice") == 0) & ~col("is_window")
    return _select_best_match(valid_matches, ["file"], ~is_whole_file)


def _select_best_match(
    matches: DataFrame, group_cols: list[str], *priority_keys: Column
) -> DataFrame:
    sort_key = struct(
        col("license") == ALL_RIGHTS_RESERVED_ID,
        *priority_keys,
        -col("cosine"),
        "license",
    )
    best = min_by(struct("license", "cosine"), sort_key).alias("best")
    return matches.groupBy(*group_cols).agg(best).select(*group_cols, "best.*")


def _nearest_templates(
    wordings: DataFrame, index: _TemplateIndex, min_cosine: float
) -> DataFrame:
    """Join on terms to find the best ``license`` and ``cosine`` per ``wording`` and match type.

    A window qualifies only if it meets the threshold for its anchor's template. It is then
    assigned the most similar template overall, because related licences share most of their terms.
    """
    full_passage = struct(lit(None).cast("long").alias("template"), "text")
    passage_array = array_prepend(windows(col("terms")), full_passage)
    texts = index.passages.with_reachable(
        wordings.withColumn("terms", split("text", " "))
    )
    passages = texts.select(
        "wording", posexplode_outer(passage_array).alias("passage", "cut")
    ).select("wording", "passage", col("cut.template").alias("named"), "cut.text")

    postings = index.postings
    idf = coalesce("idf", lit(index.unknown_idf))
    similarities = (
        _compute_term_frequencies(passages)
        .join(broadcast(postings.select("term", "idf").distinct()), "term", "left")
        .withColumn("ours", _l2_normalize(col("tf") * idf, "wording", "passage"))
        .join(broadcast(postings.drop("idf")), "term")
        .groupBy("wording", "passage", "named", "template", "license")
        .agg(
            F.round(F.sum(col("ours") * col("theirs")), 6).alias("cosine"),
            ((count("*") == 1) & (F.max("n_terms") > 1)).alias("is_lone_word"),
        )
    )
    matches_anchor_template = bool_or(col("named") == col("template"))
    matches = (
        similarities.filter(col("cosine") >= min_cosine)
        .withColumn("is_window", isnotnull("named"))
        .withColumn(
            "is_near_named",
            matches_anchor_template.over(Window.partitionBy("wording", "passage")),
        )
        .filter(~col("is_window") | col("is_near_named"))
    )
    return _select_best_match(matches, ["wording", "is_window", "is_lone_word"])


def _license_declaration() -> Column:
    return struct("license", "cosine", "path")


def _resolve_inherited_licenses(file_licenses: DataFrame) -> DataFrame:
    """Join each ``folder`` to its ancestors and return the nearest licence file's declaration."""
    sort_key = struct(isnull("license"), -col("cosine"), "license", "path")
    folder_licenses = (
        file_licenses.filter("is_license_file")
        .groupBy(col("folder").alias("ancestor"))
        .agg(min_by(_license_declaration(), sort_key).alias("inherited"))
    )

    def get_ancestor_path(depth: Column) -> Column:
        prefix = concat(
            call_function("substring_index", "folder", lit("/"), depth), lit("/")
        )
        return when(depth > 0, prefix).otherwise("")

    ancestors = transform(
        sequence(lit(0), regexp_count("folder", lit("/"))), get_ancestor_path
    )
    folder_ancestors = (
        file_licenses.select("folder")
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    ancestor_licenses = skew_safe_join(folder_ancestors, folder_licenses, ["ancestor"])
    return ancestor_licenses.groupBy("folder").agg(
        max_by("inherited", length("ancestor")).alias("inherited")
    )
