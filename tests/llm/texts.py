"""Helpers for building small synthetic test corpora."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

from turnout.llm.tokens import tokenizer_file

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row pos size start count ids n_lines dropped spans kept n_words node".split()
)


def generate_text(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate synthetic text with one sentence per line. Different seeds share no phrases."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren sto vu é tra bel no is um".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    ]
    lines = [
        words[start : start + line_words] for start in range(0, n_words, line_words)
    ]
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def make_edge_case_rows() -> list[Row]:
    """Return edge cases: null and duplicate IDs, duplicate rows, and null, empty, blank, non-ASCII and long texts."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\v\f "),
        (904, "one"),
        (905, "ÉCOLE İstanbul 你好，世界 🙂 it's <|endoftext|>    x\x00y"),
        (906, generate_text(906, 40_000)),
        (907, generate_text(907, 70)),
        (907, generate_text(907, 70)),
        (908, generate_text(908, 60)),
        (908, generate_text(909, 60)),
        (None, generate_text(910, 80)),
        (None, None),
        (-(2**63), generate_text(911, 55)),
        (2**63 - 1, generate_text(911, 55)),
    ]


def sort_in_corpus_order(rows: list[Row]) -> list[Row]:
    """Sort rows by document ID (nulls last), then by text."""
    return sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, (row[1] or "").encode())
    )


def create_documents_df(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """Create a multi-partition documents DataFrame with null metadata and conflicting column names."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    null_string = lit(None).cast("string")
    metadata = {
        "lang": null_string,
        "source": null_string,
        "n_chars": length("text").cast("long"),
    }
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table)
        .repartition(3, "text")
        .withColumns(metadata | extra_columns)
    )


def get_reference_token_ids(text: str | None, vocabulary: str) -> list[int]:
    """Encode the full text with the tokenizers library and return its token IDs."""
    return _tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(ids: bytes) -> list[int]:
    """Decode little-endian uint32 token IDs into a list."""
    return np.frombuffer(ids, "<u4").tolist()


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    tokenizer.encode_special_tokens = True
    return tokenizer
