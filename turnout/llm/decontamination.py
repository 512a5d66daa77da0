"""Detect training documents that contain benchmark test items.

The items are indexed, and every passage of every document is run as a BM25 query against them. A
hit only shows shared words; it counts as a leak only if the word order also matches the item.
The index is broadcast, so document text is never shuffled.

A document that quotes only one line of an item scores too low against the full item. A second index
therefore stores short excerpts, spaced so that every long quotation contains one.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    octet_length,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from turnout.llm.arrays import (
    sizes_to_offsets,
    list_array,
    parent_indices,
    concat_ranges,
    split_batches,
)
from turnout.llm.bm25 import Bm25Index, CollectionStats
from turnout.llm.corpus import Corpus, null_to_empty, map_text_batches
from turnout.llm.words import Words, hash_ngrams
from turnout.llm.workspace import cache_per_worker, materialize
from turnout.operators.skew import skew_safe_join

# Items are indexed in chunks of at most this many words. Passages are sliding windows of twice this
# length that start at each multiple of it, so any chunk in a text lies fully within some passage.
STRIDE = 64

# Number of rarest words indexed per excerpt. A query must match all of them to retrieve it.
_EXCERPT_TERMS = 4

_LEAK_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("key", "item_id")]
    + [(name, pa.float64()) for name in ("score", "question_overlap", "answer_overlap")]
    + [("quoted_words", pa.int64())]
)


@dataclass(frozen=True)
class LeakPolicy:
    """Thresholds for deciding whether a passage leaks an item, ignoring case and punctuation.

    An item is retrieved if it reaches ``min_score`` times its BM25 self-score. Question and answer
    overlap are the fractions of their ``ngram``-word n-grams found in or near the passage. Both
    must reach ``min_overlap``, unless a question of at least ``telling_words`` words reaches
    ``lone_overlap``. Quoting ``quote_words`` consecutive words of the item (13 in Brown et al.,
    2020) also counts as a leak. Items are broadcast in shards of about ``shard_bytes``, and each
    shard requires one pass over the documents.
    """

    min_score: float = 0.5
    ngram: int = 3
    min_overlap: float = 0.5
    lone_overlap: float = 0.8
    telling_words: int = 8
    quote_words: int = 13
    shard_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.ngram <= self.quote_words:
            raise ValueError("an n-gram needs a word, and a quotation needs an n-gram")


def find_leaks(
    docs: DataFrame, items: DataFrame, policy: LeakPolicy = LeakPolicy()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``leaks`` (sorted by item) per document.

    ``items`` must have ``item_id``, ``question`` and ``answer``. Each leak has ``item_id``,
    ``score`` (null if only an excerpt was retrieved), ``question_overlap``, ``answer_overlap`` (1
    for a field with no words) and ``quoted_words``, the number of item words covered by quotations.
    Sharding does not affect the results.

    Null or empty texts are clean, and long texts are searched in full. Duplicate rows get the same
    result. All leaked items are reported, including ties, and items are deduplicated. Items shorter
    than one n-gram, including null items, never match. Other columns are ignored. With no items,
    all documents are clean. Empty ``docs`` returns no rows.
    """
    corpus = Corpus.of(docs)
    sorted_leaks = sort_array(collect_list(struct(*_LEAK_SCHEMA.names[1:]))).alias(
        "leaks"
    )
    leaks_by_doc = (
        _ItemShards(items, policy).leaks(corpus).groupBy("key").agg(sorted_leaks)
    )
    leaks = coalesce("leaks", array())
    return corpus.texts.join(leaks_by_doc, "key", "left").select(
        "doc_id",
        (F.size(leaks) > 0).alias("contaminated"),
        F.size(leaks).cast("long").alias("n_items"),
        leaks.alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, policy: LeakPolicy = LeakPolicy()
) -> DataFrame:
    """Drop the documents that ``find_leaks`` flags as contaminated, preserving all columns.

    If the items fit in one shard, this is a filter on a single scan. Otherwise the documents are
    anti-joined with the leaks from all shards.
    """
    shards = _ItemShards(items, policy)
    if shards.count > 1:
        corpus = Corpus.of(docs)
        return corpus.without(shards.leaks(corpus))
    get_finder = shards.finder(0)

    def is_clean(texts: pa.Array) -> pa.Array:
        contaminated = [text_idx for text_idx, *_ in get_finder().leaks(texts)]
        return pa.array(np.isin(np.arange(len(texts)), contaminated, invert=True))

    return docs.where(map_text_batches("text", is_clean, "boolean"))


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer`` (the last sentence), keeping ``item_id``."""
    text = null_to_empty("text")
    question = regexp_extract(text, r"(?s)^.*(?:[.?!]\s|\n)(?=\s*\S)", 0)
    answer = substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


class _ItemShards:
    """Deduplicated items split into ``count`` shards, each small enough to broadcast."""

    def __init__(self, items: DataFrame, policy: LeakPolicy):
        text_cols = [null_to_empty(name).alias(name) for name in ("question", "answer")]
        items = items.select(col("item_id").cast("long"), *text_cols).distinct()
        item_bytes = octet_length("question") + octet_length("answer") + 16
        self.count = (
            items.agg(F.sum(item_bytes)).first()[0] or 0
        ) // policy.shard_bytes + 1
        shard = pmod(xxhash64(*items.columns), self.count)
        text = concat_ws(" ", "question", "answer")
        self._items = materialize(
            items.withColumns({"shard": shard, "text": text}), "items"
        )
        self._entries, self._words, self._holders = _compute_collection_stats(
            self._items, policy.ngram
        )
        self._policy = policy

    def finder(self, shard: int) -> Callable[[], "LeakFinder"]:
        """Return a function that tasks call to get the shard's ``LeakFinder``, cached per worker."""
        in_shard = col("shard") == shard
        policy = self._policy
        shard_items, counts = (
            df.where(in_shard).toArrow() for df in (self._items, self._holders)
        )
        doc_freqs = pd.Series(
            counts["holders"].to_numpy(), counts["term"].to_numpy().view(np.uint64)
        )
        payload = shard_items.to_pydict(), CollectionStats(
            self._entries, self._words, doc_freqs
        )
        return cache_per_worker(
            self._items.sparkSession, payload, lambda data: LeakFinder(*data, policy)
        )

    def leaks(self, corpus: Corpus) -> DataFrame:
        """Return one row per document and leaked item, scanning the texts once per shard."""
        texts = corpus.texts.select("key", "text")
        shard_leaks = (
            _search_leaks(texts, self.finder(shard)) for shard in range(self.count)
        )
        return reduce(DataFrame.unionByName, shard_leaks)


def _search_leaks(
    texts: DataFrame, get_finder: Callable[[], "LeakFinder"]
) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            keys = batch["key"].to_pylist()
            leaks = [
                (keys[text_idx], *leak)
                for text_idx, *leak in get_finder().leaks(batch["text"])
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(leaks, pa.struct(_LEAK_SCHEMA))
            )

    return materialize(
        texts.mapInArrow(search, from_arrow_schema(_LEAK_SCHEMA)), "leaks"
    )


def _compute_collection_stats(
    items: DataFrame, min_words: int
) -> tuple[int, int, DataFrame]:
    """Return the global chunk count, word count and document frequencies of each shard's terms."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            item_idx, chunks = _chunk_items(Words.terms(batch["text"]), min_words)
            terms = list_array(chunks.hashes.view(np.int64), chunks.bounds)
            yield pa.record_batch(
                {"shard": batch["shard"].take(item_idx), "terms": terms}
            )

    chunk_terms = items.select("shard", "text").mapInArrow(
        extract_terms, "shard long, terms array<long>"
    )
    chunk_terms = materialize(chunk_terms, "entries")
    n_chunks, n_words = chunk_terms.agg(count("*"), F.sum(F.size("terms"))).first()
    postings = chunk_terms.select(
        "shard", explode(array_distinct("terms")).alias("term")
    )
    shard_freqs = postings.groupBy("shard", "term").count()
    global_freqs = shard_freqs.groupBy("term").agg(F.sum("count").alias("holders"))
    return (
        n_chunks,
        n_words,
        materialize(skew_safe_join(shard_freqs, global_freqs, ["term"]), "holders"),
    )


def _chunk_items(items: Words, min_words: int) -> tuple[np.ndarray, Words]:
    """Return item indices and their chunks of at most ``STRIDE`` words, shortest chunk first."""
    n_chunks = -(-items.counts // STRIDE) * (items.counts >= min_words)
    item_idx, chunk_idx = parent_indices(n_chunks), concat_ranges(0, n_chunks)
    starts, ends = (
        items.counts[item_idx] * i // n_chunks[item_idx]
        for i in (chunk_idx, chunk_idx + 1)
    )
    order = np.argsort(ends - starts, kind="stable")
    item_idx, starts, lengths = item_idx[order], starts[order], (ends - starts)[order]
    hashes = items.hashes[concat_ranges(items.bounds[item_idx] + starts, lengths)]
    return item_idx, Words(hashes, sizes_to_offsets(lengths))


def _excerpts(
    items: Words, quote_words: int, doc_freqs: pd.Series
) -> tuple[np.ndarray, Words]:
    """Return the item index and rarest words of each excerpt.

    Excerpts are sliding windows spaced so that any quotation of ``quote_words`` words contains one.
    """
    length = min(2 * quote_words // 3 + 1, STRIDE)
    step = quote_words - length + 1
    counts = ((items.counts - length) // step + 1) * (items.counts >= quote_words)
    item_idx = parent_indices(counts)
    starts = items.bounds[item_idx] + concat_ranges(0, counts) * step
    words = items.hashes[starts[:, None] + np.arange(length)]
    freqs = doc_freqs.loc[words.ravel()].to_numpy().reshape(words.shape)
    rarest = np.take_along_axis(
        words, np.argsort(freqs, kind="stable")[:, :_EXCERPT_TERMS], 1
    )
    return item_idx, Words(
        rarest.ravel(), np.arange(len(item_idx) + 1) * rarest.shape[1]
    )


class _PassageSearcher:
    """A BM25 index of item chunks or excerpts, queried with document passages."""

    def __init__(
        self, item_idx: np.ndarray, entries: Words, stats: CollectionStats | None = None
    ):
        self._item_of = item_idx.tolist()
        self._index = Bm25Index(entries, stats) if self._item_of else None

    def hits(
        self, words: Words, threshold: float
    ) -> Iterator[tuple[tuple[int, int, int], float]]:
        """Yield ``((text index, passage word offset, item index), score)`` for each hit."""
        if self._index is None:
            return
        n_strides = -(-words.counts // STRIDE)
        n_passages = np.maximum(n_strides - 1, 1)
        stride_offsets = sizes_to_offsets(n_strides)[:-1]
        terms = self._index.term_ids(words.hashes)
        in_vocab_idx = np.flatnonzero(terms >= 0)
        terms = terms[in_vocab_idx]
        text_idx = parent_indices(words.counts)[in_vocab_idx]
        stride_idx = (in_vocab_idx - words.bounds[text_idx]) // STRIDE

        # Passages overlap: a word belongs to the one starting at its stride and to the previous one.
        in_current = stride_idx < n_passages[text_idx]
        in_previous = stride_idx > 0
        passage_idx = stride_offsets[text_idx] + stride_idx
        queries = np.concatenate(
            [passage_idx[in_current], passage_idx[in_previous] - 1]
        )
        terms = np.concatenate([terms[in_current], terms[in_previous]])
        query_to_text = parent_indices(n_strides)
        query_to_start = concat_ranges(0, n_strides) * STRIDE
        for query, entry, score in self._index.search(queries, terms, threshold):
            yield (
                int(query_to_text[query]),
                int(query_to_start[query]),
                self._item_of[entry],
            ), score


class LeakFinder:
    """Worker-side leak detector holding one shard's indexes and the item words to verify hits."""

    def __init__(
        self, items: dict[str, list], stats: CollectionStats, policy: LeakPolicy
    ):
        self._policy = policy
        self._item_ids = items["item_id"]
        self._questions, self._answers, self._items = (
            Words.terms(pa.array(items[name], pa.string()))
            for name in ("question", "answer", "text")
        )
        self._parts = _PassageSearcher(*_chunk_items(self._items, policy.ngram), stats)
        self._excerpts = _PassageSearcher(
            *_excerpts(self._items, policy.quote_words, stats.holders)
        )

    def leaks(self, texts: pa.Array) -> list[tuple]:
        """Return ``(text index, item id, *metrics)`` for each text and leaked item."""
        words, best_matches = Words.terms(texts), {}
        scores = {hit: 0.0 for hit, _ in self._excerpts.hits(words, 1.0)}
        for hit, score in self._parts.hits(words, self._policy.min_score):
            scores[hit] = max(scores.get(hit, 0.0), round(score, 6))

        for (text_idx, start, item_idx), score in scores.items():
            question = self._questions.of(item_idx)
            answer = self._answers.of(item_idx)
            margin = len(question) + len(answer)
            context = words.of(text_idx)[
                max(start - margin, 0) : start + 2 * STRIDE + margin
            ]
            overlaps = self._overlap(question, context), self._overlap(answer, context)
            n_quoted = self._quoted(self._items.of(item_idx), context)
            if n_quoted or self._is_leak(len(question), *overlaps):
                best_matches[text_idx, item_idx] = max(
                    best_matches.get((text_idx, item_idx), ()),
                    (score, *overlaps, n_quoted),
                )
        return [
            (text_idx, self._item_ids[item_idx], score or None, *metrics)
            for (text_idx, item_idx), (score, *metrics) in best_matches.items()
        ]

    def _quoted(self, item: np.ndarray, context: np.ndarray) -> int:
        size = self._policy.quote_words
        context_ngrams = set(hash_ngrams(context, size).tolist())
        starts = [
            i
            for i, ngram in enumerate(hash_ngrams(item, size).tolist())
            if ngram in context_ngrams
        ]
        return len({start + offset for start in starts for offset in range(size)})

    def _overlap(self, words: np.ndarray, context: np.ndarray) -> float:
        if not len(words):
            return 1.0
        size = min(self._policy.ngram, len(words))
        ngrams = set(hash_ngrams(words, size).tolist())
        return len(ngrams.intersection(hash_ngrams(context, size).tolist())) / len(
            ngrams
        )

    def _is_leak(
        self, n_question_words: int, question_overlap: float, answer_overlap: float
    ) -> bool:
        policy = self._policy
        is_question_leak = (
            n_question_words >= policy.telling_words
            and question_overlap >= policy.lone_overlap
        )
        return (
            is_question_leak
            or min(question_overlap, answer_overlap) >= policy.min_overlap
        )
