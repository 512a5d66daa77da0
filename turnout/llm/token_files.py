"""On-disk format for token ids: blocks transposed into planes and compressed with Zstandard.

The high bits of token ids have low entropy and the top bits are constant. Each block is therefore
split into byte planes or bit planes, which are compressed independently.

A token directory holds two Parquet tables, which Spark can commit and read on any file system:

- ``chunks``: one file per shard (a range of doc ids) and one row per block: ``shard``, ``block``,
  ``n_ids``, ``n_bytes``, ``planes`` (Zstandard frames, least significant first) and ``parts`` (the
  document slices in the block). All blocks in a shard except the last have the same number of ids.
- ``index``: each block's ``start`` offset in the global token stream, its min and max doc id and
  its size. Readers look up an offset here and decompress only the blocks they need.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from turnout.llm.arrays import binary_array, sizes_to_offsets, split_batches
from turnout.llm.corpus import Corpus
from turnout.llm.tokens import (
    ID_BYTES,
    ID_TYPE,
    TEXT_BYTES_PER_BATCH,
    broadcast_encoder,
)
from turnout.llm.workspace import ROW_GROUP_OPTIONS, shuffle_cleanup
from turnout.session import get_shuffle_partitions
from turnout.sources import files

# ``first`` is the offset within the shard at which the part's document starts.
_PART_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("doc_id", "first", "n_tokens", "length")]
)
_CHUNK_SCHEMA = (
    "shard long, block long, n_ids long, n_bytes long, planes array<binary>,"
    " parts array<struct<doc_id long, first long, n_tokens long, length long>>"
)
_INDEX_SCHEMA = (
    "shard long, block long, start long, n_ids long,"
    " least_doc_id long, greatest_doc_id long, n_bytes long"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    ids_per_block: int = 1 << 16,
    plane_bits: int = 8,
) -> None:
    """Write token ids to a new directory in ``doc_id`` order, with ``end_id`` after each document.

    ``plane_bits`` is 8 for byte planes, which keep repeated phrases visible to the compressor, or 1
    for bit planes. A null or empty text produces only the end id, and a long text spans multiple
    blocks. Duplicate rows are preserved, null ids sort last and other columns are ignored. Empty
    input produces a directory with no blocks.
    """
    if plane_bits not in (1, 8):
        raise ValueError("a plane holds 1 or 8 bits of each id")
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path, end_id)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = split_batches(batches, "text", TEXT_BYTES_PER_BATCH)
        encoded_batches = (
            (batch["doc_id"], *get_encoder().encode(batch["text"]))
            for batch in text_batches
        )
        for block, (ids, parts) in enumerate(_blocks(encoded_batches, ids_per_block)):
            planes = encode_planes(ids, plane_bits)
            yield pa.record_batch(
                {
                    "shard": [TaskContext.get().partitionId()],
                    "block": [block],
                    "n_ids": [len(ids)],
                    "n_bytes": [sum(map(len, planes))],
                    "planes": [planes],
                    "parts": pa.array([parts], pa.list_(_PART_TYPE)),
                }
            )

    # Text is smaller than its token ids, so shuffle and sort before tokenizing.
    texts = Corpus.of(docs).texts
    sorted_texts = texts.repartitionByRange(
        get_shuffle_partitions(spark), "key"
    ).sortWithinPartitions("key")
    writer = sorted_texts.mapInArrow(encode_shard, _CHUNK_SCHEMA).write.options(
        **ROW_GROUP_OPTIONS
    )
    with shuffle_cleanup(spark):
        writer.parquet(files.join(path, "chunks"), compression="none")
    _build_chunk_index(_read_chunks(spark, path)).write.parquet(
        files.join(path, "index")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    ``ids`` are little-endian 32-bit integers. Only documents spanning multiple blocks are shuffled.
    """
    shard_starts = dict(
        read_chunk_index(spark, path).groupBy("shard").agg(F.min("start")).collect()
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, block, n_ids, _, planes, parts in zip(*batch.columns):
                doc_id, doc_offset, n_tokens, length = parts.values.flatten()
                ids = decode_planes(planes.as_py(), n_ids.as_py())
                yield pa.record_batch(
                    {
                        "doc_id": doc_id,
                        "start": doc_offset.to_numpy() + shard_starts[shard.as_py()],
                        "n_tokens": n_tokens,
                        "ids": binary_array(
                            ids, sizes_to_offsets(length.to_numpy()) * ID_BYTES
                        ),
                        "block": pa.repeat(block, len(doc_id)),
                    }
                )

    schema = "doc_id long, start long, n_tokens long, ids binary, block long"
    parts = _read_chunks(spark, path).mapInArrow(decode_batches, schema)
    is_complete = F.length("ids") == col("n_tokens") * ID_BYTES
    sorted_parts = sort_array(collect_list(struct("block", "ids")))["ids"]
    concatenated_ids = aggregate(
        sorted_parts, lit(b""), lambda acc, part: concat(acc, part)
    )
    multi_block_docs = (
        parts.filter(~is_complete)
        .groupBy("doc_id", "start", "n_tokens")
        .agg(concatenated_ids.alias("ids"))
    )
    return parts.filter(is_complete).drop("block").unionByName(multi_block_docs)


def read_chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the block index. It is written last, so a token directory without one is incomplete."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(files.join(path, "index"))


def read_token_range(
    spark: SparkSession, path: str, start: int, end: int
) -> np.ndarray:
    """Read the token ids at offsets ``[start, end)``, such as one training batch.

    Takes one scan of the index and one of the overlapping blocks, regardless of their number.
    """
    overlaps = (col("start") < end) & (col("start") + col("n_ids") > start)
    entries = read_chunk_index(spark, path).filter(overlaps).groupBy("shard")
    shards = sorted(
        entries.agg(F.min("block"), F.max("block"), F.min("start")).collect()
    )
    if not shards:
        return np.zeros(0, ID_TYPE)
    block_filter = lit(False)
    for shard, first_block, last_block, _ in shards:
        block_filter |= (col("shard") == shard) & col("block").between(
            first_block, last_block
        )
    blocks = sorted(
        _read_chunks(spark, path).filter(block_filter).drop("parts").collect()
    )
    ids = np.concatenate([decode_planes(block.planes, block.n_ids) for block in blocks])
    *_, base_offset = shards[0]
    return ids[max(start - base_offset, 0) : end - base_offset]


def encode_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Transpose a block of ids and compress each of its 4 byte planes or 32 bit planes."""
    planes = ids.view(np.uint8).reshape(-1, ID_BYTES).T
    if plane_bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def decode_planes(frames: list[bytes], n_ids: int) -> np.ndarray:
    """Decode the output of ``encode_planes``. A corrupt plane fails checksum validation."""
    decompressor = zstandard.ZstdDecompressor()
    planes = np.array(
        [np.frombuffer(decompressor.decompress(frame), np.uint8) for frame in frames]
    )
    if len(planes) > ID_BYTES:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=n_ids), axis=0, bitorder="little"
        )
    return np.stack(planes, axis=1).reshape(-1).view(ID_TYPE)


def _blocks(
    encoded_batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    ids_per_block: int,
) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Split a shard's token stream into blocks, yielding each block's ids and document parts."""
    buffer, parts, position = [], [], 0
    for doc_ids, ids, offsets in encoded_batches:
        for doc_id, remaining in zip(doc_ids.to_pylist(), np.split(ids, offsets[1:-1])):
            doc_metadata = (doc_id, position, len(remaining))
            while len(remaining):
                capacity = ids_per_block - position % ids_per_block
                part = remaining[:capacity]
                remaining = remaining[capacity:]
                buffer.append(part)
                parts.append((*doc_metadata, len(part)))
                position += len(part)
                if len(part) == capacity:
                    yield np.concatenate(buffer), parts
                    buffer, parts = [], []
    if buffer:
        yield np.concatenate(buffer), parts


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_CHUNK_SCHEMA).parquet(files.join(path, "chunks"))


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    def count_preceding_ids(window: WindowSpec) -> Column:
        return F.sum("n_ids").over(window) - col("n_ids")

    entries = chunks.select(
        "shard",
        "block",
        "n_ids",
        array_min("parts.doc_id").alias("least_doc_id"),
        array_max("parts.doc_id").alias("greatest_doc_id"),
        "n_bytes",
    )
    # The unpartitioned window is safe because its input is only one row per shard.
    shard_totals = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shard_starts = shard_totals.select(
        "shard", count_preceding_ids(Window.orderBy("shard")).alias("start")
    )
    block_start = col("start") + count_preceding_ids(
        Window.partitionBy("shard").orderBy("block")
    )
    return entries.join(shard_starts, "shard").withColumn("start", block_start)
