"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Stage outputs are materialized as Parquet
in the shared directory, so a downstream failure never recomputes earlier stages. Nulls, edge-case
text, duplicate rows, extra columns and empty tables are handled as in ``turnout.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from turnout.llm.corpus import load_table
from turnout.llm.decontamination import drop_contaminated, split_items
from turnout.llm.jaccard_join import drop_near_duplicates
from turnout.llm.line_dedup import drop_shared_lines
from turnout.llm.packing import pack_documents
from turnout.llm.quality import assess_quality
from turnout.llm.shingle_sets import Similarity
from turnout.llm.tokens import tokenizer_file
from turnout.llm.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Documents with null or empty text are dropped."""
    return assess_quality(docs, load_table(spark, sf_dir, "labels")).kept


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicated line only in its first document, and drop documents left blank."""
    return drop_shared_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each exact or near-duplicate cluster. Blank texts never match."""
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are always kept."""
    return drop_contaminated(docs, split_items(load_table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's token IDs into 2,048-token sequences. Empty text yields only the EOS ID."""
    payload = {"ids_crc32": crc32("ids"), "ids": col("ids")}
    return pack_documents(
        docs, tokenizer_file("byte_bpe_50k.json"), end_id=1, payload=payload
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
