"""Pack documents into fixed-length training sequences by solving a cutting-stock problem.

Only a length histogram is collected to the driver. A linear program turns it into patterns, such
as "1,200 + 800 + 48 tokens, 5 million times". Pieces are then ranked within each size and assigned
to sequences by rank, so each task processes only its own partition of the documents.
"""

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from turnout.llm.corpus import Corpus, join_text_metadata
from turnout.llm.cutting_stock import Pattern, cutting_patterns
from turnout.llm.tokens import ID_BYTES, tokenize
from turnout.llm.workspace import materialize
from turnout.session import get_shuffle_partitions

# Lengths are rounded up to this many significant bits, which adds less than 1% overhead per piece
# and limits the linear program to 640 sizes for 2,048-token sequences.
_SIZE_PRECISION_BITS = 8

_PIECE_KEY_COLUMNS = ["key", "start"]


@dataclass(frozen=True)
class PackingPlan:
    """Packing patterns and their repeat counts for documents split every ``piece_length`` tokens."""

    piece_length: int
    patterns: list[tuple[Pattern, int]]

    @property
    def sequences(self) -> int:
        """Total number of sequences in the plan."""
        return sum(repeats for _, repeats in self.patterns)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    max_padding: float = 0.01,
    payload: dict[str, Column] | None = None,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``, ``start`` (within its document), ``length``, ``ids``
    (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (both contiguous from 0).
    ``payload`` maps output column names to expressions over ``ids``. These columns replace
    ``ids``, which avoids shuffling the token IDs.

    Null or empty text yields one piece containing only ``end_id``. Long text is split into as many
    pieces as needed. Duplicate rows are each packed, equal-size pieces are ranked
    deterministically, other columns are ignored, and empty input returns no rows.
    """
    tokens = materialize(
        tokenize(Corpus.of(docs).texts, tokenizer_path, end_id), "tokens"
    )
    plan = plan_packing(tokens, sequence_length, max_padding)
    pieces = _split_into_pieces(tokens, plan.piece_length)
    payload = {"ids": col("ids")} if payload is None else payload
    payload_cols = [value.alias(name) for name, value in payload.items()]
    piece_data = pieces.select(
        "key", "doc_id", "start", "length", *payload_cols, "doc_tokens"
    )
    positions = _assign_sequence_positions(
        pieces.select(*_PIECE_KEY_COLUMNS, "length"), plan
    )
    packed = join_text_metadata(piece_data, positions, "inner", "start")
    return packed.select(*piece_data.columns[1:], "sequence_id", "offset")


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate packed pieces into sequences.

    Returns ``sequence_id``, ``lengths`` (piece lengths, for attention masks) and ``ids``. Each
    sequence is padded to ``sequence_length`` unless its length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("length")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    target_length = when(bit_count("length") == 1, col("length")).otherwise(
        sequence_length
    )
    padded = rpad(
        ids,
        (target_length * ID_BYTES).cast("int"),
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id", col("parts.length").alias("lengths"), padded.alias("ids")
    )


def plan_packing(
    tokens: DataFrame, sequence_length: int, max_padding: float
) -> PackingPlan:
    """Build a packing plan from an ``n_tokens`` histogram with at most ``sequence_length`` rows.

    Initially, documents are split only if they exceed ``sequence_length``. While the padding
    fraction exceeds ``max_padding`` and the piece length is even, it is halved and the plan rebuilt.
    """
    remainder = (col("n_tokens") % sequence_length).alias("rest")
    histogram = tokens.groupBy(remainder).agg(F.count("*"), F.sum("n_tokens")).collect()
    max_sequences = (
        sum(total_tokens for *_, total_tokens in histogram)
        / sequence_length
        / (1 - max_padding)
        + 1
    )

    piece_length = sequence_length
    while True:
        demand = Counter()
        for remainder, n_docs, total_tokens in histogram:
            tail_length = remainder % piece_length
            demand[piece_length] += (
                total_tokens - n_docs * tail_length
            ) // piece_length
            if tail_length:
                demand[min(_round_up_length(tail_length), piece_length)] += n_docs
        plan = PackingPlan(piece_length, cutting_patterns(+demand, sequence_length))
        if plan.sequences <= max_sequences or piece_length % 2:
            return plan
        piece_length //= 2


def _round_up_length(length: int) -> int:
    return length + -length % 2 ** max(length.bit_length() - _SIZE_PRECISION_BITS, 0)


def _size(length: Column, piece_length: int) -> Column:
    step = F.pow(
        2, greatest(F.length(F.bin(length)) - _SIZE_PRECISION_BITS, lit(0))
    ).cast("long")
    return least(length + pmod(-length, step), lit(piece_length))


def _split_into_pieces(tokens: DataFrame, piece_length: int) -> DataFrame:
    starts = sequence(lit(0).cast("long"), col("n_tokens") - 1, lit(piece_length))
    length = least(col("n_tokens") - col("start"), lit(piece_length))
    ids = substring(
        "ids", (col("start") * ID_BYTES + 1).cast("int"), piece_length * ID_BYTES
    )
    pieces = tokens.withColumn("start", explode(starts))
    return pieces.withColumns(
        {"length": length, "ids": ids, "doc_tokens": col("n_tokens")}
    )


def _assign_sequence_positions(pieces: DataFrame, plan: PackingPlan) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece."""
    ranked = _rank_pieces_by_size(
        pieces.withColumn("size", _size(col("length"), plan.piece_length))
    )
    slot = col("rank") - col("first_rank")
    assigned = (
        ranked.join(broadcast(_build_pattern_slots(pieces.sparkSession, plan)), "size")
        .filter((slot >= 0) & (slot < col("count") * col("times")))
        .withColumn("sequence_id", col("first_sequence") + slot % col("times"))
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(*_PIECE_KEY_COLUMNS)
    offset = F.sum("length").over(sequence_window) - col("length")
    return assigned.select(*_PIECE_KEY_COLUMNS, "sequence_id", offset.alias("offset"))


def _rank_pieces_by_size(pieces: DataFrame) -> DataFrame:
    """Rank pieces from 0 within each size, sharding to avoid skew when one size dominates."""
    n_shards = get_shuffle_partitions(pieces.sparkSession)
    sharded = pieces.withColumn(
        "shard", pmod(xxhash64(*_PIECE_KEY_COLUMNS), lit(n_shards))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("size").orderBy("shard")
    ) - col("count")
    shard_offsets = (
        sharded.groupBy("size", "shard")
        .count()
        .select("size", "shard", preceding_count.alias("before"))
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("size", "shard").orderBy(*_PIECE_KEY_COLUMNS)
    )
    return sharded.join(shard_offsets, ["size", "shard"]).withColumn(
        "rank", col("before") + rank_in_shard - 1
    )


def _build_pattern_slots(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Build a lookup table of rank ranges per size and pattern (at most a few patterns per size)."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, repeats in plan.patterns:
        for size, count in pattern.items():
            rows.append((size, next_rank[size], count, repeats, first_sequence))
            next_rank[size] += count * repeats
        first_sequence += repeats
    names = ["size", "first_rank", "count", "times", "first_sequence"]
    columns = [
        pa.array([row[i] for row in rows], pa.int64()) for i in range(len(names))
    ]
    return spark.createDataFrame(pa.table(columns, names))
