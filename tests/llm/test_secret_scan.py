"""Tests comparing the secret scan with Python regexes and brute-force sliding-window entropy.

All keys, tokens and passwords in this file are fake.
"""

import math
import random
import re
from collections import Counter
from dataclasses import replace
from string import ascii_letters, ascii_lowercase, digits

import pytest
from pyspark.sql.functions import col

from tests.compare import sort_rows
from tests.llm.texts import create_documents_df, make_edge_case_rows
from turnout.llm.secret_scan import (
    CHARACTER_CLASSES,
    SECRET_KINDS,
    peak_entropy,
    scan_secrets,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
FAKE_API_KEY = "q7Zk2Lw9Xv4Rb8Nt1Yc6Hm3Pd5Gs0JfA"


def max_window_entropy(candidate: str, window: int) -> float:
    counts = (
        Counter(candidate[i : i + window]) for i in range(len(candidate) - window + 1)
    )
    return max(
        -sum(n / window * math.log2(n / window) for n in c.values()) for c in counts
    )


def brute_force(text: str) -> list[tuple]:
    spans = {
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) > 5
    }
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ):
        spans |= {
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        }
    for kind in CHARACTER_CLASSES:
        for run in (
            m for m in re.finditer(kind.members + "+", text) if len(m[0]) >= 16
        ):
            width = min(len(run[0]), kind.window)
            if max_window_entropy(run[0], width) + 1e-9 >= kind.min_bits * math.log(
                width, kind.window
            ):
                spans.add(("entropy", *run.span()))
    return sorted(
        spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]), span[2])
    )


def collect_secret_spans(spark, rows, **options) -> list[tuple]:
    results = scan_secrets(create_documents_df(spark, rows), **options).collect()
    return sort_rows((row.doc_id, list(map(tuple, row.spans))) for row in results)


@pytest.mark.parametrize("characters", CHARACTER_CLASSES)
def test_peak_entropy_matches_reference(spark, characters):
    rng = random.Random(1)
    candidates = [
        "".join(
            rng.choices(characters.alphabet[: 1 + n], k=characters.window + n % 9 * 7)
        )
        for n in range(60)
    ]
    df = spark.createDataFrame(zip(candidates), "candidate string")
    actual = [
        row[0]
        for row in df.select(peak_entropy(col("candidate"), characters)).collect()
    ]
    assert actual == pytest.approx(
        [max_window_entropy(c, characters.window) for c in candidates], abs=1e-5
    )


def test_spans_match_reference(spark):
    rng = random.Random(2)
    fragments = [
        *[
            "Token",
            "API_KEY",
            "apikey",
            "passwd",
            "ſecret",
            "toKen",
            "=",
            " = ",
            ":",
            '"',
            "'",
        ],
        *[
            "abc",
            "==",
            " ",
            "\n",
            "🙂",
            "é",
            "AKIA",
            "Q7ZK2LW9XV4RB8N",
            "T",
            "9f3a07c1be52",
            FAKE_API_KEY,
        ],
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(300)
    ] + make_edge_case_rows()
    rows.append((999, "🙂 token=hunter22 secret:abc " * 3000))
    expected = sort_rows((doc_id, brute_force(text or "")) for doc_id, text in rows)
    assert {span[0] for _, spans in expected for span in spans} == set(SECRET_KINDS)
    assert collect_secret_spans(spark, rows, allow_list=()) == expected


def test_detects_random_keys_surrounded_by_padding(spark):
    rng = random.Random(3)
    keys = ["".join(rng.choices(c.alphabet, k=32)) for c in CHARACTER_CLASSES[:3] * 100]
    rows = list(enumerate(f"use {'A' * 100}{key}{'A' * 100} here" for key in keys))
    assert (
        sum(
            ("entropy", 4, 236) in spans
            for _, spans in collect_secret_spans(spark, rows)
        )
        >= 290
    )


@pytest.mark.parametrize(
    ("alphabet", "lengths"),
    [
        (ascii_lowercase + digits, [32]),
        (ascii_lowercase + "234567", [32]),
        (ascii_letters + digits, range(16, 24)),
    ],
)
def test_detects_lowercase_keys_and_keys_shorter_than_window(spark, alphabet, lengths):
    rng = random.Random(4)
    # Fake keys generated for this test.
    keys = ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(400)]
    actual = collect_secret_spans(
        spark, [(n, f"use {key} here") for n, key in enumerate(keys)]
    )
    assert sum(("entropy", 4, 4 + len(keys[n])) in spans for n, spans in actual) >= 380


def test_detects_key_at_any_offset_in_long_run(spark):
    runs = [
        "z" * offset + FAKE_API_KEY[:24] + "z" * padding
        for offset in range(225, 265)
        for padding in (0, 300)
    ]
    runs += ["z9" * 200_000 + FAKE_API_KEY, FAKE_API_KEY * 200_000]
    expected = [(n, [("entropy", 0, len(run))]) for n, run in enumerate(runs)]
    full_window_classes = [replace(CHARACTER_CLASSES[2], min_bits=4.58)]
    assert (
        collect_secret_spans(spark, list(enumerate(runs)), classes=full_window_classes)
        == expected
    )


def test_allow_list_suppresses_false_positives_but_not_pattern_matches(spark):
    false_positives = [
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
        "TheQuickBrownFoxJumpsOverTheLazyDog",
        "org/quick-brown/v2/fox_jumps/lazy_dog",
        "SimpleXMLRPCServer",
        "_WindowsConsoleIO",
        FAKE_API_KEY + "EXAMPLE",
    ]
    rows = list(enumerate(false_positives))
    assert all(spans for _, spans in collect_secret_spans(spark, rows, allow_list=()))
    assert not any(spans for _, spans in collect_secret_spans(spark, rows))
    assert collect_secret_spans(
        spark, [(1, f"token: {FAKE_API_KEY}")], allow_list=[FAKE_API_KEY]
    ) == [(1, [("assign", 0, 39)])]


def test_empty_input_returns_no_rows(spark):
    assert collect_secret_spans(spark, []) == []
