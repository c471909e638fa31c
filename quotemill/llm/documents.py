"""What the document operators share: stored intermediate tables, row keys, and Arrow-batched text work."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.session import new_run_folder

#: Bytes of text handed to a text function at once; a longer text comes alone.
BATCH_BYTES = 32 << 20
SLOTS = 1 << 18


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that lost executors and later
    uses never compute it again."""
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_documents(spark: SparkSession, tables_dir: str, table: str = "documents") -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def document_key(doc_id: Column, text: Column) -> Column:
    """A never-null key of 96 hash bits; rows that agree in id and text share it."""
    return F.struct(F.xxhash64(doc_id, text).alias("a"), F.hash(text, doc_id).alias("b"))


def touched_rows(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` may be among those in the one column of ``keys``, and all others, told apart without moving a row.

    One bit of a table of ``SLOTS`` longs stands for many keys. That table is all that is broadcast, however many keys there
    are; the more there are, the more other rows come with those that they touch.
    """
    place = lambda k: F.xxhash64(k)
    slot = lambda k: F.pmod(place(k), F.lit(SLOTS))
    bit = lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(place(k), 40), F.lit(64)).cast("int"))
    (name,) = keys.columns
    bits = stored(keys.groupBy(slot(F.col(name)).alias("slot")).agg(F.bit_or(bit(F.col(name))).alias("bits")), "touched-slots")
    marked = rows.join(F.broadcast(bits), slot(rows[key]) == bits["slot"], "left")
    touched = F.coalesce(bits["bits"].bitwiseAND(bit(rows[key])) != 0, F.lit(False))
    columns = [rows[c] for c in rows.columns]
    return marked.where(touched).select(*columns), marked.where(~touched).select(*columns)


def map_texts(
    docs: DataFrame,
    text: str,
    keep: list[str],
    results: str,
    compute: Callable[..., list[pa.Array]],
    batch_bytes: int = BATCH_BYTES,
    using: tuple[str, ...] = (),
) -> DataFrame:
    """Apply ``compute`` to the whole texts of ``docs``, in batches, without a shuffle.

    ``compute`` gets UTF-8 texts (null for null) and the columns in ``using``, and returns one array for each field of the DDL string
    ``results``. The output has these fields after ``document``, a struct of the columns in ``keep``,
    so input columns never clash with results. An empty table gives an empty table.
    """
    source = docs.select(
        F.struct(*[docs[c] for c in keep]).alias("document") if keep else F.struct(F.lit(0).alias("none")).alias("document"),
        docs[text].cast("binary").alias("text"),
        *[docs[c] for c in using],
    )
    found = StructType.fromDDL(results)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_of(batch, 1, batch_bytes):
                columns = compute(*part.columns[1:])
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["document", *found.names])
                del columns
                give_back_memory()

    return source.mapInArrow(run, StructType([source.schema["document"], *found.fields]))


def give_back_memory() -> None:
    """Return freed memory to the system: Spark keeps idle Python workers, and they would hold on to it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def parts_of(batch: pa.RecordBatch, column: int, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose binary column holds at most ``most`` bytes, or one row."""
    size, first = 0, 0
    for i, n in enumerate(pc.binary_length(batch.column(column)).fill_null(0).to_pylist()):
        if size + n > most and i > first:
            yield batch.slice(first, i - first)
            size, first = 0, i
        size += n
    if batch.num_rows > first:
        yield batch.slice(first)
