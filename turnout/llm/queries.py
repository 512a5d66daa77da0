"""Named queries, each applying one operator to the full tables in a data directory.

When an operator outputs text or token ids, the query reports sizes and checksums instead, so two
runs or corpus builds can be compared without storing either output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from turnout.llm.chat import rotate_perspectives
from turnout.llm.corpus import load_table
from turnout.llm.decontamination import find_leaks, split_items
from turnout.llm.jaccard_join import near_duplicate_components
from turnout.llm.line_dedup import dedup_lines
from turnout.llm.packing import pack_documents
from turnout.llm.quality import assess_quality
from turnout.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from turnout.llm.shingle_sets import Similarity
from turnout.llm.substring_dedup import remove_repeats
from turnout.llm.token_files import read_token_files, write_token_files
from turnout.llm.tokens import tokenizer_file
from turnout.sources.scratch import scratch_dir


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    docs = load_table(spark, data_dir, "documents")
    checksum = {"ids_crc32": crc32("ids")}
    return pack_documents(
        docs, tokenizer_file("byte_bpe_50k.json"), end_id=1, payload=checksum
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of removed duplicate lines and a checksum of the remaining text."""
    deduplicated = dedup_lines(load_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def found_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a checksum of pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return scan_secrets(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes its language's certified cutoffs."""
    docs, labels = (
        load_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return assess_quality(docs, labels).report


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes and report removal counts and a checksum per document."""
    zero = lit(0).cast("long")
    return remove_repeats(
        load_table(spark, data_dir, "documents"), min_length=200
    ).select(
        "doc_id",
        "n_bytes",
        aggregate("removed", zero, lambda acc, s: acc + s["end"] - s["start"]).alias(
            "n_removed"
        ),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 90% Jaccard similarity of three-word shingles."""
    docs = load_table(spark, data_dir, "documents")
    return near_duplicate_components(docs, Similarity(words=3, percent=90))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation from each participant's perspective, with the spans to train on."""
    return rotate_perspectives(load_table(spark, data_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    items = split_items(load_table(spark, data_dir, "benchmark"))
    return find_leaks(load_table(spark, data_dir, "documents"), items)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and report a checksum per document."""
    docs = load_table(spark, data_dir, "documents")
    path = scratch_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return (
        read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
