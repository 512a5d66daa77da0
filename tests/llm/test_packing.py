"""Test that packing is lossless and efficient, and that its LP solver reaches known optima."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.texts import (
    create_documents_df,
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
    unpack_token_ids,
)
from turnout.llm.cutting_stock import (
    find_best_patterns,
    cutting_patterns,
    solve_lp_relaxation,
)
from turnout.llm.packing import pack_documents, build_padded_sequences
from turnout.llm.tokens import tokenizer_file

BYTE_TOKENIZER = "byte_bpe_50k.json"


def run_packing(spark, rows, sequence_length):
    return pack_documents(
        create_documents_df(spark, rows),
        tokenizer_file(BYTE_TOKENIZER),
        1,
        sequence_length,
    )


def validate_sequence_lengths(segments) -> list[int]:
    """Assert that sequence IDs and offsets are contiguous, and return each sequence's length."""
    end_offsets = defaultdict(int)
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert segment.offset == end_offsets[segment.sequence_id]
        end_offsets[segment.sequence_id] += segment.length
    assert list(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


def test_knapsack_finds_best_pattern_for_each_size():
    sizes = np.array([3, 5, 7, 11])
    prices = np.array([0.13, 0.24, -0.1, 0.5])
    feasible_patterns = [
        p for p in map(np.array, np.ndindex(9, 5, 4, 3)) if p @ sizes <= 24
    ]
    candidates = find_best_patterns(sizes, prices, 24)
    assert (candidates @ sizes <= 24).all()
    for i in range(len(sizes)):
        best_value = max(
            pattern @ prices for pattern in feasible_patterns if pattern[i]
        )
        assert (candidates[candidates[:, i] > 0] @ prices).max() == pytest.approx(
            best_value
        )


def test_lp_relaxation_reaches_textbook_optimum():
    _, pattern_counts = solve_lp_relaxation(
        np.array([14, 31, 36, 45]), np.array([211, 395, 610, 97]), 100
    )
    assert pattern_counts.sum() == pytest.approx(452.25, abs=0.01)


def test_patterns_use_fewer_bins_than_first_fit_decreasing():
    # First-fit decreasing needs 11 million bins for this demand.
    demand = {51: 6_000_000, 27: 6_000_000, 26: 6_000_000, 23: 12_000_000}
    assert sum(num_bins for _, num_bins in cutting_patterns(demand, 100)) == 9_000_000


@pytest.mark.parametrize("most", [1, 30, 10**11])
def test_patterns_satisfy_demand_exactly(most):
    rng = random.Random(most)
    for _ in range(10):
        demand = {rng.randint(1, 90): rng.randint(1, most) for _ in range(25)}
        packed_counts = Counter()
        for pattern, num_bins in cutting_patterns(demand, 90):
            assert sum(size * count for size, count in pattern.items()) <= 90
            packed_counts.update(
                {size: count * num_bins for size, count in pattern.items()}
            )
        assert packed_counts == demand


def test_packs_each_token_exactly_once_with_high_utilization(spark, any_size):
    rows = [
        (seed, generate_text(seed, 3 + seed * 37 % 900)) for seed in range(150)
    ] + make_edge_case_rows()
    segments = run_packing(spark, rows, 2048).collect()

    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        ids = [*get_reference_token_ids(text, BYTE_TOKENIZER), 1]
        expected.update((doc_id, len(ids), pos, token) for pos, token in enumerate(ids))
    for segment in segments:
        ids = list(enumerate(unpack_token_ids(segment.ids), segment.start))
        assert len(ids) == segment.length
        actual.update(
            (segment.doc_id, segment.doc_tokens, pos, token) for pos, token in ids
        )
    assert actual == expected

    lengths = validate_sequence_lengths(segments)
    assert max(lengths) <= 2048
    assert sum(lengths) > 0.98 * 2048 * len(lengths)


def test_splits_poorly_fitting_documents_into_smaller_segments(spark):
    segments = run_packing(
        spark, [(doc_id, "a" + " a" * 35) for doc_id in range(200)], 64
    ).collect()
    assert {segment.doc_tokens for segment in segments} == {37}
    assert len(validate_sequence_lengths(segments)) <= 200 * 37 / 64 / 0.99 + 1


def test_pads_sequences_unless_length_is_power_of_two(spark):
    for num_words, padding in ((3, []), (4, [0] * 11)):
        text = " ".join("a" * num_words)
        [sequence] = build_padded_sequences(
            run_packing(spark, [(1, text)], 16), 0, 16
        ).collect()
        assert unpack_token_ids(sequence.ids) == [
            *get_reference_token_ids(text, BYTE_TOKENIZER),
            1,
            *padding,
        ]
        assert sequence.lengths == [num_words + 1]


def test_empty_input_returns_no_segments(spark):
    assert run_packing(spark, [], 2048).collect() == []
