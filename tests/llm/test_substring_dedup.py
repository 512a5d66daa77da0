"""Tests comparing the run-length index and substring deduplication with brute-force counts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import sort_rows
from tests.llm.texts import create_documents_df, make_edge_case_rows, generate_text
from turnout.llm.arrays import flatten_bytes
from turnout.llm.run_index import RunIndex
from turnout.llm.substring_dedup import CHUNK_SIZE, remove_repeats


def brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    substring_counts = Counter(
        t[i : i + length] for _, t in texts for i in range(len(t) - length + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if substring_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, masked in zip(text, duplicate_mask) if not masked
        )


def removed(spark, rows, *options) -> list[tuple]:
    results = remove_repeats(create_documents_df(spark, rows), *options).collect()
    return sort_rows(
        (*row[:2], list(map(tuple, row.removed)), bytes(row.kept)) for row in results
    )


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00\x01\xff", b"abcdefgh"])
def test_matching_statistics_equal_longest_repeat_at_each_position(alphabet):
    rng = random.Random(0)
    for count in (1, 2, 5, 12):
        strings = [
            bytes(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(count)
        ]
        substring_counts = Counter(
            s[a:b] for s in strings for b in range(len(s) + 1) for a in range(b)
        )
        query_indices = rng.sample(range(count), count // 2 + 1)
        expected = [
            sum(
                substring_counts[s[start:end]] > 1
                for end in range(start + 1, len(s) + 1)
            )
            for s in (strings[n] for n in query_indices)
            for start in range(len(s))
        ]
        index = RunIndex(*flatten_bytes(pa.array(strings)))
        assert index.matching_statistics(np.array(query_indices)).tolist() == expected


def test_duplicates_barely_increase_index_size():
    baseline_runs, duplicated_runs = (
        RunIndex(*flatten_bytes(pa.array([generate_text(1, 300)] * n))).runs
        for n in (1, 50)
    )
    assert duplicated_runs <= baseline_runs + 2


def test_duplicates_require_min_length_and_never_span_documents(spark):
    rows = [
        (1, "xabcdey"),
        (2, "zabcdew"),
        (3, "1abcd2"),
        (4, "ab"),
        (5, "cde"),
        (6, "qqqqqq"),
    ]
    assert removed(spark, rows, 5) == [
        (1, 7, [(1, 6)], b"xy"),
        (2, 7, [(1, 6)], b"zw"),
        (3, 6, [], b"1abcd2"),
        (4, 2, [], b"ab"),
        (5, 3, [], b"cde"),
        (6, 6, [(0, 6)], b""),
    ]


@pytest.mark.parametrize("max_crowd", [3, 4096])
def test_matches_reference_on_duplicates_shared_passages_and_edge_cases(
    spark, max_crowd
):
    passage = generate_text(1, 200)
    base = generate_text(2, 400)
    rows = make_edge_case_rows() + [
        (800, "ha " * 68),
        (801, "é" * 100 + "x"),
        (802, "-" * 5000),
    ]
    for n in range(60):
        rows.append(
            (
                n,
                f"{generate_text(10 + n, 30)}{passage[n % 3 : 150 + 2 * n]}{generate_text(90 + n, n)}",
            )
        )
    rows += [(100 + n, f"{base[: 90 * n]}#{base[90 * n + 1 :]}") for n in range(25)]
    long_text = generate_text(906, 40_000)
    cross_chunk_text = long_text.encode()[CHUNK_SIZE - 100 : CHUNK_SIZE + 300].decode(
        errors="ignore"
    )
    rows += [(200, long_text[100_000:100_300] * 2), (201, cross_chunk_text)]
    assert removed(spark, rows, 200, max_crowd) == sort_rows(brute_force(rows, 200))


def test_matches_reference_on_binary_alphabet_with_skewed_anchors(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices("ab", [6, 1], k=rng.randrange(200))))
        for n in range(150)
    ]
    assert removed(spark, rows, 30) == sort_rows(brute_force(rows, 30))


def test_empty_input_returns_no_rows(spark):
    assert removed(spark, []) == []
