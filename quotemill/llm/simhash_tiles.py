"""Near-duplicate documents by SimHash, compared exactly in tiles.

A fingerprint holds the majority of each bit over the hashes of a text's shingles. Equal fingerprints
are first reduced to one row. Two fingerprints within the radius agree in at least one of ``radius + 1``
bit ranges, so fingerprints meet by range value; there, tiles of them are compared by exclusive-or and
bit count, and tile pairs whose population counts differ by more than the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.components import components
from quotemill.llm.documents import document_key, give_back_memory, map_texts, read_documents, stored, touched_rows

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
TILE = 512
#: Fingerprints with one range value that one task compares; more are split into blocks, paired with each other.
BLOCK = 32_768
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the space-joined word shingles, repeats included; zero without words."""
    from xxhash import xxh64_intdigest

    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxh64_intdigest(b" ".join(words), SEED)
    votes, n = np.zeros(64, np.int64), len(words) - shingle + 1
    for k in range(0, n, 1 << 16):
        part = words[k : k + (1 << 16) + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle))))
        hashes = np.array([xxh64_intdigest(g, SEED) for g in grams], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", keep: list[str] | None = None, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Per row: the struct ``document`` (columns in ``keep``) and ``fingerprint`` (its 64 bits as a long).
    Null, empty and blank texts have fingerprint zero."""

    def compute(texts: pa.BinaryArray) -> list[pa.Array]:
        found = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
        return [pa.array(found.view(np.int64))]

    return map_texts(docs, text, keep or docs.columns, "fingerprint long", compute)


def tile_links(values: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of values within ``radius`` bits, for every pair that shares a group.

    ``group`` is ascending, and bit counts ascend within a group. A tile may span groups; links found across
    them are true links too.
    """
    counts = np.bitwise_count(values)
    for i in range(0, len(values), TILE):
        own, last = slice(i, i + TILE), group[min(i + TILE, len(values)) - 1]
        for j in range(i, len(values), TILE):
            if group[j] > last:
                break
            other = slice(j, j + TILE)
            if group[own][0] == group[other][-1] and int(counts[other].min()) - int(counts[own].max()) > radius:
                break  # one group: later tiles have still more bits
            a, b = np.nonzero(np.bitwise_count(values[own, None] ^ values[None, other]) <= radius)
            keep = a + i < b + j
            yield a[keep] + i, b[keep] + j


def _spanning(a: np.ndarray, b: np.ndarray, root: np.ndarray) -> list[tuple[int, int]]:
    """The links that join two trees of ``root``, which is updated: never more than there are values."""

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept = []
    # Links inside a tree that is known already need no look.
    for x, y in zip(a.tolist(), b.tolist()) if len(a) else ():
        p, q = top(x), top(y)
        if p != q:
            root[max(p, q)] = min(p, q)
            kept.append((x, y))
    return kept


def near_links(distinct: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between ``fingerprint`` values (no repeats) that connect all values within ``radius`` bits.

    Links that would close a circle within a task are left out; they connect nothing new.
    """
    width = 64 // (radius + 1)
    ranges = [F.shiftright("fingerprint", k * width).bitwiseAND((1 << width) - 1) for k in range(radius + 1)]
    met = distinct.select("fingerprint", F.posexplode(F.array(*ranges)).alias("band", "value"))
    large = met.groupBy("band", "value").count().where(F.col("count") > BLOCK)
    large = large.select("band", "value", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    met = met.join(stored(large, "large-bit-ranges"), ["band", "value"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    met = met.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("band", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    keys = ["band", "value", "low", "high"]
    dealt = met.repartition(*keys).sortWithinPartitions(*keys, F.bit_count("fingerprint"))
    dealt = dealt.select(F.xxhash64(*keys).alias("key"), "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(rows: pa.Table) -> pa.RecordBatch:
            key = rows["key"].to_numpy()
            values = rows["fingerprint"].to_numpy().view(np.uint64)
            group = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
            root, found = list(range(len(values))), []
            for a, b in tile_links(values, group, radius):
                found += _spanning(a, b, root)
            ends = np.array(found, np.int64).reshape(-1, 2)
            signed = values.view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(signed[ends[:, 0]]), pa.array(signed[ends[:, 1]])], ["a", "b"])

        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held)
            key = rows["key"].to_numpy()
            whole = int(np.argmax(key == key[-1]))  # the last group may go on in the next batch
            if whole and len(key) >= BLOCK:
                yield links(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
                give_back_memory()
        if held:
            yield links(pa.Table.from_batches(held))
            give_back_memory()

    return dealt.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", radius: int = MAX_BITS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Per row: ``doc_id``, ``key`` (see ``document_key``), ``fingerprint`` and ``component_id``, the smallest id in its
    group of texts connected by fingerprints within ``radius`` bits. Null ids never name a group with other ids.
    """
    keyed = docs.select("doc_id", document_key(docs["doc_id"], docs[text]).alias("key"), docs[text].alias("text"))
    marked = stored(fingerprints(keyed, "text", ["doc_id", "key"], shingle).select("document.*", "fingerprint"), "fingerprints")
    firsts = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    labels = components(near_links(firsts.select("fingerprint"), radius))
    grouped = firsts.join(labels, firsts["fingerprint"] == labels["value"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least, "component").select("fingerprint", "component_id", "component")
    return marked.join(stored(named, "fingerprint-groups"), "fingerprint")


def one_of_each(docs: DataFrame, text: str = "text", radius: int = MAX_BITS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id, unchanged.

    Exact repeats of that row go too.
    """
    found = stored(near_duplicates(docs, text, radius, shingle).select("doc_id", "key", "component"), "near-duplicates")
    firsts = found.groupBy("component").agg(F.min(F.struct("doc_id", "key")).alias("first"), F.count("*").alias("n"))
    # Most documents are alone in their group. The others are few, and only they are shuffled.
    grouped = stored(firsts.where("n > 1").select("component", F.col("first.key").alias("first_key")), "document-groups")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), document_key(docs["doc_id"], docs[text]).alias("key"))
    touched, others = touched_rows(rows, "key", found.join(grouped, "component").select("key"))
    others = others.select("row.*")
    gone = found.join(grouped, "component").where("key <> first_key").select("key").distinct()
    return others.unionByName(touched.join(gone, "key", "left_anti").dropDuplicates(["key"]).select("row.*"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the folder's documents by near-equal text: the fingerprint and the group of each document."""
    found = near_duplicates(read_documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
