"""Test the grouped prefix join against a brute-force all-pairs document comparison."""

import random
import re
from itertools import combinations

import pytest

from tests.compare import assert_same_rows, sort_rows, collect_sorted_rows
from tests.llm.texts import (
    create_documents_df,
    sort_in_corpus_order,
    make_edge_case_rows,
    generate_text,
)
from turnout.llm import jaccard_join
from turnout.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_components,
    similar_pairs,
)
from turnout.llm.shingle_sets import Similarity


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def brute_force(rows, similarity):
    """Return similarity edges keyed by sorted row index, and each row's component assignment."""
    rows = sort_in_corpus_order(rows)
    shingle_sets = [shingles(text, similarity.words) for _, text in rows]
    edges, labels = {}, list(range(len(rows)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        intersection = len(left & right)
        union = len(left) + len(right) - intersection
        if intersection and 100 * intersection >= similarity.percent * union:
            edges[a, b] = intersection / union
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return edges, [
        (row[0], len(shingle_set), rows[root][0])
        for row, shingle_set, root in zip(rows, shingle_sets, labels)
    ]


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate mutated copies of a few texts with a common footer, many near the threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(8):
        variants = [generate_text(cluster_id, rng.choice([8, 40, 150])).split()]
        for _ in range(rng.choice([3, 40])):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = rng.choices(
                    "abc", k=rng.randrange(2)
                )
            variants.append(words)
        texts += [" ".join(words) + " the same old footer" for words in variants]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_matches_at_threshold_cluster_transitively_and_short_texts_form_one_shingle(
    spark,
):
    words = [f"w{n}" for n in range(13)]
    rows = [(5, words[:11]), (3, words[:12]), (9, words), (1, words[:10])]
    rows = [(doc_id, " ".join(text)) for doc_id, text in rows]
    rows += [(20, "Two\twords"), (21, "two WORDS "), (22, "two")]
    rows += [(23, "É"), (24, "é"), (25, ""), (26, "")]
    assert collect_sorted_rows(
        near_duplicate_components(create_documents_df(spark, rows), Similarity(3, 90))
    ) == [
        *[(1, 8, 1), (3, 10, 3), (5, 9, 3), (9, 11, 3)],
        *[(20, 1, 20), (21, 1, 20), (22, 1, 22), (23, 1, 23), (24, 1, 24)],
        *[(25, 0, 25), (26, 0, 26)],
    ]


def test_components_match_brute_force_with_edge_cases(spark):
    rows = generate_near_duplicates(0) + make_edge_case_rows()
    components_df = near_duplicate_components(create_documents_df(spark, rows))
    assert collect_sorted_rows(components_df) == sort_rows(
        brute_force(rows, Similarity())[1]
    )


def test_components_match_brute_force_with_small_tiles(spark, as_if_large):
    rows = generate_near_duplicates(1)
    similarity = Similarity(3, 90)
    components_df = near_duplicate_components(
        create_documents_df(spark, rows), similarity, tile=3
    )
    assert collect_sorted_rows(components_df) == sort_rows(
        brute_force(rows, similarity)[1]
    )


@pytest.mark.parametrize(
    ("similarity", "tile"), [(Similarity(3, 90), 4), (Similarity(1, 50), 512)]
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, similarity, tile):
    rows = generate_near_duplicates(2)
    edges_df, members_df = similar_pairs(
        create_documents_df(spark, rows), similarity, tile
    )
    first_id_by_set = {}
    expected_members = [
        (n, first_id_by_set.setdefault(shingles(text, similarity.words), n))
        for n, text in rows
    ]
    assert collect_sorted_rows(members_df) == expected_members
    expected = brute_force(rows, similarity)[0].items()
    canonical_ids = set(first_id_by_set.values())
    assert_same_rows(
        collect_sorted_rows(edges_df),
        [(*pair, score) for pair, score in expected if set(pair) <= canonical_ids],
    )


def test_deduplicates_large_cluster_with_few_candidate_pairs(spark, monkeypatch):
    original_verify = jaccard_join._verified
    candidate_counts = []

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    words = generate_text(1, 150).split()
    rows = [
        (n, " ".join([*words[: n % 150], f"own{n}", *words[n % 150 :]]))
        for n in range(3000)
    ]
    docs = create_documents_df(spark, [*rows, rows[0], (None, "apart"), (3000, None)])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "size") == [
        (None, "mine"),
        (0, "mine"),
        (3000, "mine"),
    ]
    assert sum(candidate_counts) < 50 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(create_documents_df(spark, [])).collect() == []
