"""Test BM25 retrieval against exhaustive scoring, and leak detection on synthetic documents."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, lit

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.texts import create_documents_df, make_edge_case_rows, generate_text
from turnout.llm.arrays import parent_indices
from turnout.llm.bm25 import K1, B, Bm25Index
from turnout.llm.decontamination import (
    LeakPolicy,
    drop_contaminated,
    find_leaks,
    split_items,
)
from turnout.llm.words import Words

ITEMS_SCHEMA = "item_id long, question string, answer string"
QUESTION = generate_text(1, 30)
ANSWER = generate_text(2, 9)


def collect_leaks(spark, rows, items, policy=LeakPolicy()) -> list[tuple]:
    leaks_df = find_leaks(
        create_documents_df(spark, rows),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        policy,
    )
    return collect_sorted_rows(leaks_df, "doc_id", "leaks.item_id")


@pytest.mark.parametrize("threshold", [0.15, 0.5, 1.0])
def test_search_returns_exactly_the_entries_meeting_threshold(threshold):
    rng = random.Random(0)

    def sample_words(max_words: int) -> list[str]:
        weights = [1 / rank for rank in range(1, 151)]
        return [
            f"w{n}"
            for n in rng.choices(range(150), weights, k=rng.randint(1, max_words))
        ]

    entries = [sample_words(20) for _ in range(61)]
    queries = [sample_words(90) for _ in range(200)] + entries + [["unknown"]]
    doc_freq = Counter(word for entry in entries for word in set(entry))
    avg_length = sum(map(len, entries)) / len(entries)

    def bm25(query: list[str], entry: list[str]) -> float:
        length_norm = K1 * (1 - B + B * len(entry) / avg_length)
        return sum(
            math.log(1 + (61.5 - doc_freq[word]) / (doc_freq[word] + 0.5))
            * n
            / (n + length_norm)
            for word, n in Counter(entry).items()
            if word in query
        )

    scores = {
        (q, e): bm25(query, entry) / bm25(entry, entry)
        for q, query in enumerate(queries)
        for e, entry in enumerate(entries)
    }
    entry_words, query_words = (
        Words.terms(pa.array(map(" ".join, texts))) for texts in (entries, queries)
    )
    index = Bm25Index(entry_words)
    terms = index.term_ids(query_words.hashes)
    hits = index.search(
        parent_indices(query_words.counts)[terms >= 0], terms[terms >= 0], threshold
    )
    expected = {pair: score for pair, score in scores.items() if score >= threshold}
    assert len(hits) == len(expected)
    assert {(q, e): score for q, e, score in hits} == pytest.approx(expected)
    assert index.search(np.zeros(0, int), np.zeros(0, int), threshold) == []


def test_detects_item_at_any_document_offset(spark):
    rows = [
        (
            n,
            f"{generate_text(100 + n, n)} {QUESTION} {ANSWER} {generate_text(500 + n, n % 70)}",
        )
        for n in range(200)
    ]
    items = [(7, QUESTION, ANSWER), (8, generate_text(3, 20), generate_text(4, 5))]
    assert collect_leaks(spark, rows, items) == [(n, [7]) for n in range(200)]


@pytest.mark.parametrize("shard_bytes", [1500, 1 << 20])
def test_detects_edited_items_and_ignores_incidental_word_overlap(spark, shard_bytes):
    words = f"{QUESTION} {ANSWER}".split()
    long_question = generate_text(5, 400)
    cases = {
        "“" + " — ".join(words).upper() + "”": [7, 8],
        " ".join(words[:10] + ["changed"] + words[11:20] + words[21:]): [7, 8],
        QUESTION: [7, 8],
        f"{generate_text(6, 30_000)} {long_question} Yes.": [9],
        "Do owls hunt? At night.": [10],
        "Do owls hunt? Nobody knows.": [],
        ANSWER: [],
        " ".join(sorted(words)): [],
        long_question[:400]: [9],
        " ".join(long_question.split()[:12]): [],
    }
    items = [
        *[
            (7, QUESTION, ANSWER),
            (7, QUESTION, ANSWER),
            (8, QUESTION, ANSWER),
            (9, long_question, "yes"),
        ],
        *[(10, "Do owls hunt?", "At night"), (11, None, None), (12, "one", "")],
    ]
    expected = [
        *enumerate(cases.values()),
        *((doc_id, []) for doc_id, _ in make_edge_case_rows()),
    ]
    actual = collect_leaks(
        spark,
        [*enumerate(cases), *make_edge_case_rows()],
        items,
        LeakPolicy(shard_bytes=shard_bytes),
    )
    assert actual == sort_rows(expected)


def test_quote_from_any_item_offset_leaks_at_thirteen_words_but_not_twelve(spark):
    question = generate_text(7, 140)
    answer = generate_text(8, 10)
    words = f"{question} {answer}".split()
    quotes = [
        words[i : i + size]
        for size in (12, 13, 27)
        for i in range(len(words) - size + 1)
    ]
    rows = [
        (
            n,
            f"{generate_text(1000 + n, n % 140)} said {' '.join(quote)} once {generate_text(2000 + n, n % 90)}",
        )
        for n, quote in enumerate(quotes)
    ]
    items = spark.createDataFrame(
        [(7, question, answer), (8, QUESTION, ANSWER)], ITEMS_SCHEMA
    )
    actual = collect_sorted_rows(
        find_leaks(create_documents_df(spark, rows), items),
        "doc_id",
        "leaks.quoted_words",
    )
    assert actual == [
        (n, [len(quote)] * (len(quote) > 12)) for n, quote in enumerate(quotes)
    ]


def test_scores_are_independent_of_item_sharding(spark):
    rng = random.Random(0)
    texts = [[f"w{word}" for word in rng.sample(range(90), 8 + n)] for n in range(30)]
    items = [(n, " ".join(words), "") for n, words in enumerate(texts)]
    edited = [
        ["x" if i % 11 == 7 else word for i, word in enumerate(words)]
        for words in texts
    ]
    docs = create_documents_df(spark, list(enumerate(map(" ".join, edited))))
    unsharded, sharded = (
        sorted(
            find_leaks(
                docs, spark.createDataFrame(items, ITEMS_SCHEMA), policy
            ).collect()
        )
        for policy in (LeakPolicy(), LeakPolicy(shard_bytes=1000))
    )
    assert all(0.5 < row.leaks[0].score < 1 for row in unsharded)
    assert sharded == unsharded


@pytest.mark.parametrize("shard_bytes", [200, 1 << 20])
def test_drops_only_contaminated_row_for_duplicate_id(spark, shard_bytes):
    docs = create_documents_df(
        spark, [(1, f"{QUESTION} {ANSWER}"), (1, "clean"), (None, QUESTION), (2, None)]
    )
    items = spark.createDataFrame([(None, QUESTION, ANSWER)], ITEMS_SCHEMA)
    clean_df = drop_contaminated(docs, items, LeakPolicy(shard_bytes=shard_bytes))
    assert clean_df.dtypes == docs.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "text", "key") == [
        (1, "clean", "mine"),
        (2, None, "mine"),
    ]


def test_detects_item_in_text_with_invalid_utf8(spark):
    # Deliberately corrupt the text with invalid UTF-8 bytes.
    corrupted_text = concat(
        lit(b"\xff ").cast("string"), "text", lit(b" \xe2").cast("string")
    )
    docs = create_documents_df(spark, [(1, QUESTION)]).withColumn(
        "text", corrupted_text
    )
    assert (
        find_leaks(docs, spark.createDataFrame([(7, QUESTION, ANSWER)], ITEMS_SCHEMA))
        .first()
        .n_items
    )


def test_split_items_uses_last_sentence_as_answer(spark):
    texts = [(1, "It rains. Is it wet? Yes, very. "), (2, "One sentence."), (3, None)]
    assert collect_sorted_rows(
        split_items(spark.createDataFrame(texts, "item_id long, text string"))
    ) == [
        (1, "It rains. Is it wet? ", "Yes, very. "),
        (2, "", "One sentence."),
        (3, "", ""),
    ]


def test_empty_tables(spark):
    assert collect_leaks(spark, [(1, QUESTION)], []) == [(1, [])]
    assert collect_leaks(spark, [], [(7, QUESTION, ANSWER)]) == []
