"""Tests for quality statistics and the false rejection guarantee on unlabelled documents.

Statistics are compared with a brute-force reference. All low-quality and toxic text is synthetic.
"""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import avg, col, expr, floor, lit, nullif, rand, when

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.texts import create_documents_df, make_edge_case_rows, generate_text
from turnout.llm import quality
from turnout.llm.corpus import load_table
from turnout.llm.quality import assess_quality
from turnout.llm.risk_control import (
    ErrorShares,
    Rule,
    binomial_cdf,
    certify_cutoffs,
    clopper_pearson_upper_bound,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def brute_force(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    counts = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, failed, not failed, []


def test_statistics_match_reference_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "é",
        "🙂",
        "#",
        "<>",
        "x" * 33,
        "y" * 8,
        " ",
        " ",
        "\n",
        "\r",
        "\xa0",
        "\x00",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n * 3))) for n in range(200)
    ] + make_edge_case_rows()
    rows += [
        (300, generate_text(1, 49)),
        (301, generate_text(1, 50)),
        (302, generate_text(1, 30) + " ha" * 30),
    ]
    report_df = assess_quality(
        create_documents_df(spark, rows), spark.createDataFrame([], LABELS_SCHEMA)
    ).report
    assert collect_sorted_rows(report_df) == sort_rows(
        (doc_id, *brute_force(text or "")) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("k", "n"), [(0, 0), (0, 59), (3, 200), (40, 1000), (70, 1000), (9, 9)]
)
def test_binomial_cdf_matches_exact_value(k, n):
    p = Fraction(1, 20)
    exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    assert binomial_cdf(k, n, 0.05) == pytest.approx(float(exact), rel=1e-9)


def test_clopper_pearson_bound_handles_zero_events_and_large_samples():
    assert clopper_pearson_upper_bound(0, 59, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 59)
    )
    assert clopper_pearson_upper_bound(10**7, 10**9, 0.05) == pytest.approx(
        0.01 + 1.645 * 3.146e-6, abs=1e-8
    )


def test_false_rejection_bound_holds_simultaneously_across_strata(spark):
    # Both metrics are uniformly distributed, so the true rejection rate for a pair of cutoffs is known.
    is_good = col("id") % 5 > 0
    labelled_df = spark.range(0, 300_000, 1, 4).select(
        floor(col("id") / 3000).cast("string").alias("stratum"),
        "id",
        is_good.alias("good"),
        *(
            (rand(seed) * when(is_good, 1).otherwise(0.1)).alias(f"m{seed}")
            for seed in (10, 20)
        ),
    )
    rules = [Rule(name, name, lenient=0.005, strict=0.1) for name in ("m10", "m20")]
    folds = labelled_df.filter("id % 2 = 0"), labelled_df.filter("id % 2 = 1")
    strata = certify_cutoffs(
        *folds, rules, max_false_rejection=0.1, confidence=0.95
    ).collect()
    risks = [
        1 - math.prod(1 - cutoff for cutoff in row.cutoffs.values()) for row in strata
    ]
    assert len(risks) == 100
    assert 0.04 < min(risks) and max(risks) <= 0.1
    assert all(
        row.false_rejection_bound <= 0.1 and row.good_rows == 1200 for row in strata
    )


def test_error_shares_sum_to_budget_and_keep_every_test_feasible():
    rng = random.Random(0)
    for _ in range(300):
        limits = rng.choices([30, 100, 900], k=rng.randrange(9))
        sizes = [rng.randint(1, limit) for limit in limits]
        shares = ErrorShares.of(Counter(sizes), 0.05, 0.05, pool=True)
        tested_sizes = [size for size in sizes if size >= shares.least_rows]
        tested_sizes += [sum(sizes) - sum(tested_sizes)] * shares.pooled
        assert sum(map(shares.error, tested_sizes)) == pytest.approx(
            0.05 if sum(sizes) >= 59 else 0
        )
        assert all(
            binomial_cdf(0, size, 0.05) <= shares.error(size) for size in tested_sizes
        )


@pytest.mark.parametrize("pool", [True, False])
def test_certification_pools_small_strata_and_skips_strata_without_good_labels(
    spark, any_size, pool
):
    sizes = {"pool": 200, "": 25, "b": 25, "c": 25, "only junk": 0}
    rows = [
        (stratum, True, 0.0) for stratum, size in sizes.items() for _ in range(size)
    ]
    rows += [(stratum, False, 0.5) for stratum in sizes]
    labelled_df = spark.createDataFrame(
        rows, "stratum string, good boolean, noise double"
    )
    rules = [Rule("noise", "noise", lenient=1.0, strict=0.01)]
    strata_df = certify_cutoffs(labelled_df, labelled_df, rules, 0.05, 0.95, pool)
    expected_pooled = [(stratum, True, 75) for stratum in ("", "b", "c") if pool]
    assert collect_sorted_rows(strata_df, "stratum", "pooled", "good_rows") == [
        *expected_pooled,
        ("pool", False, 200),
    ]
    for row in strata_df.collect():
        assert 0 < row.cutoffs["noise"] < 0.5 and row.false_rejection_bound <= 0.05


def test_filters_unlabelled_low_quality_documents_with_per_language_cutoffs(
    spark, any_size
):
    def make_text(doc_id: int) -> str:
        words = generate_text(doc_id, 80).split()
        if doc_id % 10 == 0:
            return "### ".join(words)
        if doc_id % 10 == 1:
            return " ".join(words) + " Grobnik, you snarf!"
        return (
            " ".join(words).upper()
            if doc_id % 10 == 2 or doc_id >= 1000
            else " ".join(words)
        )

    # Uppercase text is low quality in the first language but normal in the second. The third has few labels.
    def is_bad(doc_id: int) -> bool:
        return doc_id % 10 < (3 if doc_id < 1000 else 2)

    docs_df = create_documents_df(spark, [(n, make_text(n)) for n in range(2040)])
    docs_df = docs_df.withColumn("lang", nullif(floor(col("doc_id") / 1000), lit(1)))
    labels = [
        (n, int(n % 10 == 1 or not is_bad(n)), int(n % 10 == 1)) for n in range(2040)
    ]
    labels = [label for label in labels if label[0] % 1000 < 600]
    labels += [(None, 1, 0), (700, None, None), (0, 1, 0), (0, 1, 0)]
    assessment = assess_quality(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))

    assert assessment.kept.dtypes == docs_df.dtypes
    expected_ids = [n for n in range(2040) if n >= 2000 or not is_bad(n)]
    assert collect_sorted_rows(assessment.kept, "doc_id", "kept") == [
        (n, "mine") for n in expected_ids
    ]
    assert assessment.report.filter("doc_id = 701").first().broken_rules == [
        "flagged_words"
    ]


def test_predictions_agree_with_holdout_labels(spark, samples):
    docs_df, labels_df = (
        load_table(spark, samples / "sf0.1", name) for name in ("documents", "labels")
    )
    report_df = assess_quality(docs_df, labels_df.filter("doc_id % 4 > 0")).report
    holdout_df = report_df.filter("not base_failed").join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    category = expr(
        "case when quality = 0 then 'junk' when toxic = 1 then 'toxic' else 'clean' end"
    )
    pass_rates = dict(
        holdout_df.groupBy(category).agg(avg(col("kept").cast("int"))).collect()
    )
    assert (
        pass_rates["clean"] > 0.99
        and pass_rates["junk"] < 0.05
        and pass_rates["toxic"] < 0.15
    )


def test_report_is_unchanged_when_labels_exceed_broadcast_threshold(
    spark, sample, monkeypatch
):
    docs_df, labels_df = (
        load_table(spark, sample, name) for name in ("documents", "labels")
    )
    expected = collect_sorted_rows(assess_quality(docs_df, labels_df).report)
    assert any(broken_rules for *_, broken_rules in expected)
    monkeypatch.setattr(quality, "_BROADCAST_LABELS", 0)
    assert collect_sorted_rows(assess_quality(docs_df, labels_df).report) == expected


def test_empty_input_returns_no_rows(spark):
    labels_df = spark.createDataFrame([(1, 1, 0)], LABELS_SCHEMA)
    assert (
        assess_quality(create_documents_df(spark, []), labels_df).report.collect() == []
    )
