"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.documents import read_documents, stored
from quotemill.llm.fm_decontamination import find_benchmark_text
from quotemill.llm.host_quality import SPACES, judge_documents
from quotemill.llm.line_runs import without_repeated_runs
from quotemill.llm.simhash_tiles import one_of_each
from quotemill.llm.tokens import encoded_documents
from quotemill.llm.vector_packing import END_ID, pack_in_place, pieces_of

#: Text encoded at once: little, because the workers of earlier stages still hold some memory.
TEXT_BATCH_BYTES = 2 << 20


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, or come from a host that mostly fails them."""
    return judge_documents(docs).where("kept").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete later repeats of line runs; a document of which nothing is left goes."""
    rows = without_repeated_runs(docs).where((F.col("n_deleted") == 0) | (F.btrim("left", F.lit(SPACES)) != ""))
    changed = {"text": F.col("left"), "n_chars": F.when(F.col("n_deleted") > 0, F.length("left")).otherwise(F.col("document.n_chars")).cast("long")}
    return rows.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with too much benchmark text; others stay as they are."""
    found = find_benchmark_text(docs, read_documents(spark, tables_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their ids and their place in a training sequence."""
    pieces = pieces_of(encoded_documents(docs, END_ID, keep=["doc_id"], batch_bytes=TEXT_BATCH_BYTES))
    return pack_in_place(stored(pieces.select("document.doc_id", "piece", "start", "length", "ids"), "token-pieces"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing what each returns."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
