"""Extract candidate passages for licence matching: whole lines and token windows.

All logic uses per-row array expressions, so non-candidate text is never shuffled.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    exists,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    log,
    map_keys,
    split,
    sqrt,
    struct,
    transform,
    trim,
    when,
)

from turnout.llm.columns import let

# Cosine similarities are rounded to six decimals before thresholding, so bounds need this margin.
_ROUNDING_TOLERANCE = 1e-6

_PROFILES_SCHEMA = """array<struct<
    template: long, size: int, fewest: int, terms: array<string>, phrases: map<string, int>,
    weights: array<struct<term: string, idf: double, theirs: double>>>>"""


class PassageFinder:
    """Find candidate passages for ``templates``, using ``unknown_idf`` for out-of-vocabulary terms.

    Each template row contains ``template`` (its ID), ``words`` (its tokens in order),
    ``identifier`` (the tokens of its licence identifier) and ``weights`` (the ``idf`` and the
    normalized TF-IDF weight ``theirs`` of each ``term``).
    """

    def __init__(
        self, templates: Sequence[Row], unknown_idf: float, min_cosine: float
    ) -> None:
        self._least = max(min_cosine - _ROUNDING_TOLERANCE, 0.0)
        self._unknown_idf = unknown_idf
        profiles = [
            _build_template_profile(template, self._least) for template in templates
        ]
        self._profiles = from_json(lit(json.dumps(profiles)), _PROFILES_SCHEMA)
        # Terms contain only letters, digits and dots, so they need no SQL escaping.
        vocabulary = "', '".join(
            sorted({term for row in templates for term in row.words})
        )
        self._known = array_distinct(
            expr(f"filter(terms, term -> term IN ('{vocabulary}'))")
        )

    def with_reachable(self, texts: DataFrame) -> DataFrame:
        """Add ``known`` (in-vocabulary ``terms``) and ``reachable`` (candidate templates) columns.

        Templates that no passage can match are pruned. By Cauchy-Schwarz, cosine similarity is
        at most the L2 norm of the template vector restricted to the shared terms.
        """
        known_terms = col("known")

        def is_candidate(template: Column) -> Column:
            squared_norm = _sum_over_weights(
                _shared_term_weights(template, known_terms),
                lambda w: w["theirs"] * w["theirs"],
            )
            return (
                (F.size(known_terms) >= template["fewest"])
                & (
                    F.size(array_intersect(known_terms, template["terms"]))
                    >= template["fewest"]
                )
                & (squared_norm >= self._least**2)
            )

        candidates = F.filter(self._profiles, is_candidate)
        return texts.withColumn("known", self._known).withColumn(
            "reachable", candidates
        )

    def may_match(self, line_terms: Column) -> Column:
        """Prefilter a line of the row's text: false only if it cannot reach the cosine threshold.

        The upper bound is the cosine similarity with terms found only in other templates left out
        of the line's norm.
        """

        def bound_meets_threshold(shared_weights: Column) -> Column:
            def compute_tf_idf(weight: Column) -> Column:
                count = F.size(line_terms) - F.size(
                    array_remove(line_terms, weight["term"])
                )
                return (1 + log(count)) * weight["idf"]

            oov_squared_norm = (
                F.size(array_except(line_terms, "known")) * self._unknown_idf**2
            )
            norm = sqrt(
                _sum_over_weights(shared_weights, lambda w: compute_tf_idf(w) ** 2)
                + oov_squared_norm
            )
            return (
                _sum_over_weights(shared_weights, lambda w: w["theirs"] * w["theirs"])
                >= self._least**2
            ) & (
                _sum_over_weights(
                    shared_weights, lambda w: compute_tf_idf(w) * w["theirs"]
                )
                >= self._least * norm
            )

        return exists(
            "reachable",
            lambda template: let(
                _shared_term_weights(template, line_terms), bound_meets_threshold
            ),
        )


def find_anchor_phrases(terms: Column) -> Column:
    """Return the anchor phrases of the row's candidate templates that occur in ``terms``."""
    anchors = flatten(
        transform("reachable", lambda template: map_keys(template["phrases"]))
    )
    return array_intersect(_build_trigrams(terms), anchors)


def windows(terms: Column) -> Column:
    """Return the ``text`` of each window around an anchor phrase, with the anchor's ``template``.

    There are two kinds of window. One is aligned to the full template, which tolerates substituted
    words. The other is a contiguous run of template terms, which excludes the text surrounding a
    shortened notice.
    """

    def build_windows(
        template: Column, trigrams: Column, matched_anchors: Column
    ) -> Column:
        def get_window_start(phrase: Column, pos: Column) -> Column:
            return when(
                array_contains(matched_anchors, phrase),
                pos - template["phrases"][phrase],
            )

        def slice_aligned_window(start: Column) -> Column:
            size = template["size"] + least(start, lit(0))
            return array_join(F.slice(terms, greatest(start, lit(0)) + 1, size), " ")

        def mask_non_template_term(term: Column) -> Column:
            return when(array_contains(template["terms"], term), term).otherwise("|")

        def tag_with_template(text: Column) -> Column:
            return struct(
                template["template"].alias("template"), trim(text).alias("text")
            )

        starts = array_distinct(
            F.filter(transform(trigrams, get_window_start), lambda s: s.isNotNull())
        )
        runs = F.filter(
            split(array_join(transform(terms, mask_non_template_term), " "), r"\|"),
            lambda run: exists(
                matched_anchors,
                lambda phrase: _pad_with_spaces(run).contains(_pad_with_spaces(phrase)),
            ),
        )
        windows = transform(
            concat(transform(starts, slice_aligned_window), runs), tag_with_template
        )
        return when(F.size(matched_anchors) > 0, array_distinct(windows)).otherwise(
            array()
        )

    def extract_for_candidates(trigrams: Column) -> Column:
        def extract_for_template(template: Column) -> Column:
            matched_anchors = array_intersect(trigrams, map_keys(template["phrases"]))
            return let(
                matched_anchors,
                lambda anchors: build_windows(template, trigrams, anchors),
            )

        return flatten(transform("reachable", extract_for_template))

    return let(_build_trigrams(terms), extract_for_candidates)


def _build_template_profile(template: Row, threshold: float) -> dict:
    cumulative_squared_weights = list(
        accumulate(sorted((w.theirs**2 for w in template.weights), reverse=True))
    )
    return {
        "template": template.template,
        "size": len(template.words),
        "fewest": bisect_left(cumulative_squared_weights, threshold**2) + 1,
        "terms": list(dict.fromkeys(template.words)),
        "phrases": _select_anchor_phrases(template),
        "weights": [weight.asDict() for weight in template.weights],
    }


def _select_anchor_phrases(template: Row) -> dict[str, int | None]:
    """Map each anchor phrase to its position in the template, or None if it has several.

    An anchor term has the highest IDF in the template or is part of the licence identifier. An
    anchor phrase is a trigram that contains an anchor term and may skip one non-anchor term.
    Requiring an anchor avoids false positives on fragments such as "all the rights", which
    resembles a template but declares no licence.
    """
    max_idf = max(weight.idf for weight in template.weights)
    anchor_terms = {w.term for w in template.weights if w.idf == max_idf} | set(
        template.identifier
    )
    words, phrase_positions = template.words, {}
    for start in range(len(words) - 2):
        for offsets in ((0, 1, 2), (0, 1, 3), (0, 2, 3)):
            span = words[start : start + offsets[-1] + 1]
            anchor_offsets = {
                offset for offset, word in enumerate(span) if word in anchor_terms
            }
            if (
                len(span) > offsets[-1]
                and anchor_offsets
                and anchor_offsets <= set(offsets)
            ):
                phrase_positions.setdefault(
                    " ".join(span[offset] for offset in offsets), set()
                ).add(start)
    return {
        phrase: min(positions) if len(positions) == 1 else None
        for phrase, positions in phrase_positions.items()
    }


def _build_trigrams(terms: Column) -> Column:
    return transform(
        terms,
        lambda term, pos: concat_ws(
            " ", term, get(terms, pos + 1), get(terms, pos + 2)
        ),
    )


def _pad_with_spaces(text: Column) -> Column:
    return concat(lit(" "), text, lit(" "))


def _shared_term_weights(template: Column, terms: Column) -> Column:
    return F.filter(
        template["weights"], lambda weight: array_contains(terms, weight["term"])
    )


def _sum_over_weights(weights: Column, value_fn: Callable[[Column], Column]) -> Column:
    return aggregate(weights, lit(0.0), lambda acc, weight: acc + value_fn(weight))
