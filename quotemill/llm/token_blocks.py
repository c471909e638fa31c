"""Token ids in compact files: patched frame-of-reference blocks, in ascending document order.

A segment holds the ids of consecutive documents. They are cut into blocks of 512 ids. A block stores
the difference of each id to the block's minimum in as many bits as nine in ten differences need; the
high parts of the others are in an exception list. The start of each block's bits and exceptions is
indexed, so a reader can open one block. Segments are rows of Parquet files, so that Spark commits,
lists and reads them in any store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.llm.documents import give_back_memory, parts_of, read_documents
from quotemill.llm.tokens import BATCH_BYTES, text_encoder
from quotemill.session import new_run_folder

BLOCK = 512
PLAIN_PERCENT = 90
#: A segment closes at this many ids; a longer document has one of its own.
SEGMENT_IDS = 1 << 18
END_ID = 2
SEGMENTS = "shard int, segment int, start long, doc_ids array<long>, n_tokens array<long>, blocks binary"


def _to_words(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of each value, block by block, as bytes of full 64-bit words.

    Eight streams of 64 values fill ``width`` words each, so every step works on whole words of all blocks.
    """
    mask = np.uint64((1 << width) - 1)
    lanes = np.ascontiguousarray(values.reshape(-1, 64, 8).transpose(1, 2, 0)).astype(np.uint64) & mask
    words = np.zeros((width, *lanes.shape[1:]), "<u8")
    for k, lane in enumerate(lanes):
        at, shift = divmod(k * width, 64)
        words[at] |= lane << np.uint64(shift)
        if shift + width > 64:
            words[at + 1] |= lane >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.transpose(2, 0, 1)).view(np.uint8).reshape(len(values), -1)


def _from_words(data: np.ndarray, width: int) -> np.ndarray:
    """The values of ``_to_words``."""
    words = np.ascontiguousarray(data.view("<u8").reshape(len(data), width, 8).transpose(1, 2, 0))
    mask = np.uint64((1 << width) - 1)
    lanes = np.empty((64, *words.shape[1:]), np.uint32)
    for k in range(64):
        at, shift = divmod(k * width, 64)
        value = words[at] >> np.uint64(shift)
        if shift + width > 64:
            value |= words[at + 1] << np.uint64(64 - shift)
        lanes[k] = value & mask
    return lanes.transpose(2, 0, 1).reshape(len(data), BLOCK)


def pack_ids(ids: np.ndarray) -> bytes:
    """Blocks of 32-bit ids: counts, then per block minimum, width, starts of bits and exceptions, then all data."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    full = np.zeros(blocks * BLOCK, np.uint32)
    full[:n] = ids
    full[n:] = ids[-1] if n else 0
    full = full.reshape(blocks, BLOCK)
    low = full.min(axis=1) if blocks else np.zeros(0, np.uint32)
    above = full - low[:, None]
    plain = np.partition(above, BLOCK * PLAIN_PERCENT // 100, axis=1)[:, BLOCK * PLAIN_PERCENT // 100] if blocks else low
    width = np.frexp(plain.astype(np.float64))[1].astype(np.uint8)
    high = above >> np.minimum(width, 31)[:, None]
    high[width == 32] = 0
    at = np.nonzero(high)
    bits_start = np.concatenate([[0], np.cumsum(width.astype(np.uint64) * (BLOCK // 8))]).astype("<u8")
    odd_start = np.concatenate([[0], np.cumsum(np.bincount(at[0], minlength=blocks))]).astype("<u8")
    bits = np.zeros(int(bits_start[-1]), np.uint8)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        where = bits_start[own].astype(np.int64)[:, None] + np.arange(int(w) * BLOCK // 8)
        bits[where] = _to_words(above[own], int(w))
    parts = [
        np.array([n, blocks], "<u8"), low.astype("<u4"), width, bits_start, odd_start,
        at[1].astype("<u2"), high[at].astype("<u4"), bits,
    ]
    return b"".join(p.tobytes() for p in parts)


def unpack_ids(data: bytes) -> np.ndarray:
    """The ids of ``pack_ids``."""
    place = 0

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal place
        found = np.frombuffer(data, kind, count, place)
        place += found.nbytes
        return found

    n, blocks = map(int, take("<u8", 2))
    low, width = take("<u4", blocks), take("u1", blocks)
    bits_start, odd_start = take("<u8", blocks + 1).astype(np.int64), take("<u8", blocks + 1).astype(np.int64)
    odd_at, odd_high = take("<u2", int(odd_start[-1])), take("<u4", int(odd_start[-1]))
    bits = take("u1", int(bits_start[-1]))
    ids = np.zeros((blocks, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        ids[own] = _from_words(bits[bits_start[own][:, None] + np.arange(int(w) * BLOCK // 8)], int(w))
    block = np.repeat(np.arange(blocks), np.diff(odd_start))
    ids[block, odd_at] |= odd_high << width[block].astype(np.uint32)
    return (ids + low[:, None]).reshape(-1)[:n]


def write_token_blocks(docs: DataFrame, folder: str, end_id: int = END_ID, tokenizer_file: str | None = None) -> None:
    """Encode whole texts and write them as segments to ``folder``, in ascending order of ``doc_id``.

    Null ids come first; rows with the same id are ordered by text. An empty table writes no segment.
    The texts are dealt out by ranges of ids, so each shard is written by one task, from its own rows.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, segment, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, sizes, data, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            blocks = pack_ids(np.frombuffer(b"".join(data), "<u4"))
            values = [[shard], [segment], [start], [doc_ids], [sizes], [blocks]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names)

        encode, end = text_encoder(tokenizer_file).encode, np.array([end_id], "<u4").tobytes()
        for part in (part for batch in batches for part in parts_of(batch, 1, BATCH_BYTES)):
            for doc_id, ids in zip(part.column(0).to_pylist(), encode(part.column(1).cast(pa.string()))):
                ids += end
                doc_ids.append(doc_id)
                sizes.append(len(ids) // 4)
                data.append(ids)
                held += sizes[-1]
                if held >= SEGMENT_IDS:
                    yield row()
                    segment, start = segment + 1, start + held
                    doc_ids, sizes, data, held = [], [], [], 0
            give_back_memory()
        if data:
            yield row()

    names = [field.split()[0] for field in SEGMENTS.split(", ")]
    ordered.select("doc_id", F.col("text").cast("binary")).mapInArrow(write, SEGMENTS).write.parquet(folder)


def read_token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``write_token_blocks``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (binary, little-endian 32-bit)."""
    segments = spark.read.schema(SEGMENTS).parquet(folder)
    # One row for each task that wrote: a running total over shards, small at any size of the input.
    shards = segments.groupBy("shard").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("ids")
    )
    before = F.coalesce(F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # So it can be broadcast, and the segments stay where they are.
    segments = segments.join(F.broadcast(shards.select("shard", before.alias("before"))), "shard").select(
        (F.col("before") + F.col("start")).alias("start"), "doc_ids", "n_tokens", "blocks"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, sizes, blocks in zip(*batch.columns):
                data = unpack_ids(blocks.as_py()).astype("<u4").tobytes()
                ends = np.cumsum(np.array(sizes.as_py(), np.int64))
                starts = ends - np.array(sizes.as_py(), np.int64)
                ids = [data[a * 4 : b * 4] for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(starts + start.as_py()), sizes.values, pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return segments.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the folder's documents as token blocks and check what the files hold, document by document."""
    folder = new_run_folder(spark, "token-blocks")
    write_token_blocks(read_documents(spark, tables_dir), folder)
    return read_token_blocks(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
