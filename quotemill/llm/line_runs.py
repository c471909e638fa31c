"""Remove runs of lines that an earlier document, or the same one, already has.

Of every ``min_lines`` consecutive line hashes the smallest is a fingerprint, so each repeated run of that
length holds the same fingerprint wherever it stands. Fingerprints that occur once are dropped; the others
are extended both ways to every run of ``min_lines`` lines around them, and of equal runs all but the first
are deleted. Longer runs are chains of such runs. Equal runs meet as counts and minima, never as pairs.

A long passage may stand on fewer lines, so shorter runs of over ``MIN_WORDS`` words count too, each as its own
fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.documents import document_key, map_texts, read_documents, stored, touched_rows

MIN_LINES = 3
#: Runs of fewer lines count if they have more words than this.
MIN_WORDS = 50
PRINTS = "prints array<struct<print:long,begin:int,around:array<long>,lines:array<int>>>"
PRINT = pa.struct(
    [("print", pa.int64()), ("begin", pa.int32()), ("around", pa.list_(pa.int64())), ("lines", pa.list_(pa.int32()))]
)


def line_prints(text: bytes | None, min_lines: int = MIN_LINES) -> list[dict]:
    """Fingerprints of a text: the hash, and the hashes and numbers of the lines that share a run of ``min_lines`` with it,
    from the non-blank line ``begin`` on; or those of a shorter run with many words. Blank lines are passed over; outer
    white space does not count."""
    from xxhash import xxh64_intdigest

    lines = [(i, line) for i, raw in enumerate((text or b"").split(b"\n")) if (line := raw.strip())]
    hashes = np.array([xxh64_intdigest(line) for _, line in lines], np.uint64).view(np.int64)
    own, numbers, reach = hashes.tolist(), [i for i, _ in lines], min_lines - 1
    spans = []
    if len(lines) >= min_lines:
        windows = np.lib.stride_tricks.sliding_window_view(hashes, min_lines)
        chosen = np.unique(np.argmin(windows, axis=1) + np.arange(len(windows)))
        spans = [(own[at], max(0, at - reach), at + min_lines) for at in chosen.tolist()]
    words = np.cumsum([0, *(len(line.split()) for _, line in lines)])
    for n in range(1, min(reach, len(lines)) + 1):
        for begin in np.flatnonzero(words[n:] - words[:-n] > MIN_WORDS).tolist():
            digest = xxh64_intdigest(hashes[begin : begin + n].tobytes())
            spans.append((digest - (1 << 64) if digest >> 63 else digest, begin, begin + n))
    return [{"print": p, "begin": a, "around": own[a:b], "lines": numbers[a:b]} for p, a, b in spans]


def repeated_runs(keyed: DataFrame, text: str, min_lines: int = MIN_LINES) -> DataFrame:
    """``key`` and ``deleted``, the numbers of the lines to delete, for each text that repeats a run.

    ``keyed`` has ``doc_id``, ``key`` (see ``document_key``) and the text. The first of equal runs is the one with the
    smallest id, then key, then place; one that overlaps the first in the same text is not a repeat.
    """

    def compute(texts: pa.BinaryArray) -> list[pa.Array]:
        return [pa.array([line_prints(t.as_py(), min_lines) for t in texts], pa.list_(PRINT))]

    found = map_texts(keyed, text, ["doc_id", "key"], PRINTS, compute)
    prints = stored(found.select("document.*", F.inline("prints")), "line-prints")
    often = stored(prints.groupBy("print").count().where("count > 1").select("print"), "repeated-prints")
    # Most prints occur once and stay where they are. The few that come along have runs of their own, which repeat nothing.
    maybe, _ = touched_rows(prints, "print", often)
    runs = maybe.withColumn("n_lines", F.least(F.size("around"), F.lit(min_lines)))
    runs = runs.select(
        "doc_id", "key", "around", "lines", "begin", "n_lines",
        F.explode(F.sequence(F.lit(1), F.size("around") - F.col("n_lines") + 1)).alias("shift"),
    )
    run = F.slice("around", F.col("shift"), F.col("n_lines"))
    runs = runs.select(
        F.struct(F.xxhash64(run).alias("a"), F.hash(run).alias("b")).alias("run"),
        F.struct("doc_id", "key", (F.col("begin") + F.col("shift") - 1).alias("place")).alias("where"),
        F.get("lines", F.col("shift") - 1).alias("from"),
        F.get("lines", F.col("shift") + F.col("n_lines") - 2).alias("to"),
        "n_lines",
    )
    firsts = runs.groupBy("run").agg(F.min("where").alias("first"))
    later = runs.join(firsts, "run").where(
        (F.col("where.key") != F.col("first.key")) | (F.col("where.place") >= F.col("first.place") + F.col("n_lines"))
    )
    spans = later.groupBy("where.key").agg(F.collect_set(F.sequence("from", "to")).alias("spans"))
    return spans.select("key", F.array_distinct(F.flatten("spans")).alias("deleted"))


def without_repeated_runs(docs: DataFrame, text: str = "text", min_lines: int = MIN_LINES) -> DataFrame:
    """``docs`` as the struct ``document``, with the text left after the deletion as ``left``, and ``n_deleted`` lines.

    Texts without a repeated run stay as they are; null stays null. Rows that agree in id and text are one document
    and are treated alike. Only texts that lose lines, and few others, are shuffled to meet their deletions.
    """
    key = document_key(docs["doc_id"], docs[text])
    runs = repeated_runs(docs.select("doc_id", key.alias("key"), docs[text].alias("text")), "text", min_lines)
    runs = stored(runs.select(F.col("key").alias("run_key"), "deleted"), "repeated-lines")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), key.alias("key"))
    body = F.col("document")[text]
    changing, others = touched_rows(rows, "key", runs.select("run_key"))
    rows = changing.join(runs, changing["key"] == runs["run_key"], "left").withColumn("lines", F.when(F.col("deleted").isNotNull(), F.split(body, "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("deleted"))
    left = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    changed = rows.select(
        "document",
        F.when(F.col("deleted").isNull(), body).otherwise(left).alias("left"),
        F.coalesce(F.size("deleted"), F.lit(0)).cast("long").alias("n_deleted"),
    )
    return changed.union(others.select("document", body, F.lit(0).cast("long")))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's documents without later repeats of line runs, and how many lines each lost."""
    rows = without_repeated_runs(read_documents(spark, tables_dir).select("doc_id", "text"))
    return rows.select("document.doc_id", "n_deleted", F.col("left").alias("text"))
