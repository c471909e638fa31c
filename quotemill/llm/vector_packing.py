"""Packing token pieces into training sequences by vector best fit.

Every sequence has three capacities: tokens, documents, and attention cost (the sum of squared piece
lengths). Pieces are placed from the longest down; each goes to the open sequence that satisfies every
capacity and whose weighted residual after placing is smallest, or best aligned with the piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.documents import read_documents, stored
from quotemill.llm.tokens import encoded_documents, n_ids

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces packed together in one task. Each such group leaves a part-filled sequence or two.
GROUP_PIECES = 8192
#: Importance of tokens, documents and attention cost: the last two only settle ties.
WEIGHTS = (1.0, 1e-6, 1e-6)


def best_fit(
    lengths: np.ndarray,
    tokens: int = SEQUENCE_TOKENS,
    documents: int | None = None,
    attention: int | None = None,
    weights: tuple[float, float, float] = WEIGHTS,
    rule: str = "norm",
) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    ``documents`` and ``attention`` default to what a full sequence of tokens can hold at most. ``rule`` is
    ``"norm"`` (smallest weighted norm of what is left) or ``"dot"`` (smallest weighted dot product of piece and
    residual, the tightest sequence in the directions the piece needs). A piece beyond a capacity is an error.
    """
    size = np.array([tokens, documents or tokens, attention or tokens**2], np.float64)
    need = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2], axis=1) / size
    if len(need) and need.max() > 1:
        raise ValueError("a piece is larger than a sequence")
    weight, slack = np.array(weights), 1e-12
    left, sequence = np.empty((len(need), 3)), np.empty(len(need), np.int64)
    number, used, open_, made = np.empty(len(need), np.int64), np.zeros(len(need), np.int64), 0, 0
    offset = np.empty(len(need), np.int64)
    least = need.min(axis=0) if len(need) else size
    for i in np.argsort(-lengths, kind="stable"):
        piece, rest = need[i], left[:open_]
        fits = np.flatnonzero((rest[:, 0] >= piece[0] - slack) & (rest[:, 1] >= piece[1] - slack) & (rest[:, 2] >= piece[2] - slack))
        if len(fits):
            after = rest[fits]
            score = (after - piece) ** 2 @ weight if rule == "norm" else after @ (weight * piece)
            at = fits[np.argmin(score)]
        else:
            at, open_ = open_, open_ + 1
            left[at], number[at], made = 1.0, made, made + 1
        left[at] -= piece
        sequence[i], offset[i] = number[at], used[number[at]]
        used[number[at]] += lengths[i]
        if (left[at] < least - slack).any():  # nothing fits any more: the last open one takes its place
            open_ -= 1
            left[at], number[at] = left[open_], number[open_]
    return sequence, offset


def pieces_of(encoded: DataFrame, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut ``ids`` longer than a sequence into full pieces; the first takes the remainder.

    Adds ``piece`` (from 0), ``start`` (ids of the document before it) and ``length``; ``ids`` are the piece's own.
    """
    total = n_ids()
    first = (total - 1) % tokens + 1
    cut = encoded.withColumn("total", total).withColumn("first", first)
    cut = cut.withColumn("piece", F.explode(F.sequence(F.lit(0), ((F.col("total") - 1) / tokens).cast("int"))))
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * tokens).cast("long")
    length = F.when(F.col("piece") == 0, F.col("first")).otherwise(tokens).cast("long")
    cut = cut.withColumn("start", start).withColumn("length", length)
    ids = F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return cut.withColumn("ids", ids).drop("total", "first")


def pack(pieces: DataFrame, rule: str = "norm", **capacities) -> DataFrame:
    """``pieces`` (any columns, with ``length``) plus ``sequence_id`` and ``offset``.

    Pieces are dealt at random into groups of about ``GROUP_PIECES``, each packed by itself, so groups are
    alike, their number follows the input, and no key can be hot. ``pieces`` should be a stored table: it is
    counted first.
    """
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64(*[c for c in pieces.columns if c != "ids"]), F.lit(groups)))

    def place(group: pa.Table) -> pa.Table:
        sequence, offset = best_fit(group["length"].to_numpy(), rule=rule, **capacities)
        number = pc.add(pc.multiply(group["packing_group"], 1 << 32), pa.array(sequence))
        return group.drop_columns("packing_group").append_column("sequence_id", number).append_column("offset", pa.array(offset))

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return dealt.groupBy("packing_group").applyInArrow(place, schema)


def pack_in_place(pieces: DataFrame, rule: str = "norm", **capacities) -> DataFrame:
    """Like ``pack``, but each task packs the pieces that it reads, in groups of ``GROUP_PIECES`` or a few more, so that no token moves.

    Each task leaves a last group that may be small. ``pieces`` should be a stored table, which is read in even parts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = [], TaskContext.get().partitionId() << 40
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
            if held and (batch is None or sum(b.num_rows for b in held) >= GROUP_PIECES):
                lengths = np.concatenate([b["length"].to_numpy() for b in held])
                sequence, offset = best_fit(lengths, rule=rule, **capacities)
                for b in held:
                    own, sequence = sequence[: b.num_rows], sequence[b.num_rows :]
                    at, offset = offset[: b.num_rows], offset[b.num_rows :]
                    yield pa.RecordBatch.from_arrays([*b.columns, pa.array(first + own), pa.array(at)], [*b.schema.names, "sequence_id", "offset"])
                held, first = [], first + len(lengths)

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return pieces.mapInArrow(run, schema)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents of the folder into sequences of at most 2048 tokens: the place of every piece."""
    encoded = encoded_documents(read_documents(spark, tables_dir), END_ID, keep=["doc_id"])
    pieces = pieces_of(encoded).select("document.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(pieces, "token-pieces"))
