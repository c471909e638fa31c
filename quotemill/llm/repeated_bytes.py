"""Remove every byte that lies in a long string found elsewhere in the corpus.

Every string of ``LENGTH`` bytes holds an anchor: the smallest hash among its short substrings, so equal
strings hold equal anchors. Anchors meet by hash. Where the whole surroundings of an anchor occur again,
all long strings around it are repeats. Where only the anchor does, the strings around it are tested in blocks of
neighbours, in the same way: by the bytes that all of a block share, and by all of its bytes. Only strings of blocks that
occur again in part are counted one by one. All are counts, summed within tasks first, so text shared by millions of documents
makes no pairs and fills no task, and copies within a batch are sent once with their number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.documents import map_texts, read_documents, stored, touched_rows

LENGTH = 200
#: Bytes of the pieces whose hashes make up all others; a multiple of eight that divides the two lengths.
PIECE = 40
#: Bytes of the substrings that can be anchors. Longer ones are more, but fewer of them occur again by chance.
ANCHOR = 80
REACH = LENGTH - ANCHOR
#: Neighbouring strings that are tested together.
BLOCK = 32
#: Bytes of one text handled at once.
CHUNK = 1 << 20
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
#: Bits kept of the hashes that only tell what may be alike: fewer to store and send.
CORE_BITS = (1 << 40) - 1
FOUND = "found array<struct<core:long,whole:long,n:int>>"
FOUND_TYPE = pa.list_(pa.struct([("core", pa.int64()), ("whole", pa.int64()), ("n", pa.int32())]))


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` consecutive values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _joined(pieces: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all substrings of ``length`` bytes, from those of their pieces."""
    n = len(pieces) - length + PIECE
    hashes = np.zeros(n, np.uint64)
    for k in range(length // PIECE):
        hashes = (hashes ^ pieces[k * PIECE : k * PIECE + n]) * FACTORS[k]
        hashes ^= hashes >> np.uint64(31)
    return hashes


@dataclass
class Part:
    """Anchors and strings of one chunk of a text: ``start`` is the chunk's place, the other places are its own."""

    start: int
    places: np.ndarray
    anchors: np.ndarray
    strings: np.ndarray  # a hash for each string of LENGTH bytes
    hashes: np.ndarray  # of all substrings that could be anchors


def parts_of_text(text: bytes) -> Iterator[Part]:
    """The chunks of a text; each string of ``LENGTH`` bytes is in one of them, with an anchor or more."""
    for start in range(0, len(text) - LENGTH + 1, CHUNK):
        part = text[start : start + CHUNK + LENGTH - 1]
        n = len(part) - PIECE + 1
        mixed = np.zeros(n, np.uint64)
        for k in range(PIECE // 8):
            mixed += np.ndarray(n, "<u8", part, 8 * k, (1,)) * FACTORS[k]
            mixed ^= mixed >> np.uint64(29)
        mixed *= FACTORS[0]
        mixed ^= mixed >> np.uint64(32)
        hashes, strings = _joined(mixed, ANCHOR), _joined(mixed, LENGTH)
        least = _extreme(hashes, REACH + 1, np.minimum)
        edge = np.zeros(REACH, np.uint64)
        # A substring is an anchor if it is the smallest of any string that holds it.
        places = np.flatnonzero(_extreme(np.concatenate([edge, least, edge]), REACH + 1, np.maximum) == hashes)
        yield Part(start, places, hashes[places].view(np.int64), strings.view(np.int64), hashes)


def surroundings(text: bytes, place: int) -> int:
    """Hash of all bytes that share a string of ``LENGTH`` with the anchor, and of its place among them."""
    from xxhash import xxh64_intdigest

    return _signed(xxh64_intdigest(text[max(0, place - REACH) : place + LENGTH], min(place, REACH)))


def _signed(digest: int) -> int:
    return digest - (1 << 64) if digest >> 63 else digest


def _first_least(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest of every ``width`` consecutive values, the first of equal ones."""
    at, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        later = values[step:] < values[:-step]
        values, at = np.where(later, values[step:], values[:-step]), np.where(later, at[step:], at[:-step])
        done += step
    return at


def blocks_of_text(text: bytes, wanted: set[int]) -> Iterator[tuple[list[tuple[int, int]], np.ndarray, np.ndarray, np.ndarray]]:
    """Strings around the anchors whose surroundings are ``wanted``, in blocks of up to ``BLOCK`` neighbours.

    For each part of the text: the blocks, as first and last possible start, then the starts of strings, their hashes, and the
    number of each one's block. A block lies alike wherever its anchor does. One at the edge of two parts comes with both.
    """
    for part in parts_of_text(text):
        chosen = np.zeros(len(part.hashes), bool)
        chosen[[p for p in part.places.tolist() if surroundings(text, p + part.start) in wanted]] = True
        if chosen.any():
            anchor = _first_least(part.hashes, REACH + 1)
            starts = np.flatnonzero(chosen[anchor])
            before = (anchor[starts] - starts) // BLOCK * BLOCK
            last = anchor[starts] - before + part.start
            blocks, number = np.unique(last * BLOCK + np.minimum(BLOCK - 1, REACH - before), return_inverse=True)
            ends = blocks // BLOCK
            yield list(zip((ends - blocks % BLOCK).tolist(), ends.tolist())), starts + part.start, part.strings[starts], number


def block_hash(text: bytes, first: int, last: int) -> int:
    """Hash of all bytes of a block's strings, and of where in them the text starts."""
    from xxhash import xxh64_intdigest

    return _signed(xxh64_intdigest(text[max(0, first) : last + LENGTH], max(0, -first) * LENGTH + last - first))


def _anchors(texts: pa.BinaryArray) -> list[pa.Array]:
    copies, rows = Counter(t for t in texts.to_pylist() if t), []
    for text in texts.to_pylist():
        times, found = copies.pop(text, 0), {}
        for part in parts_of_text(text) if times else ():
            for place, anchor in zip((part.places + part.start).tolist(), part.anchors.tolist()):
                found[place] = anchor & CORE_BITS, surroundings(text, place)
        rows.append([{"core": a, "whole": b, "n": n * times} for (a, b), n in Counter(found.values()).items()])
    return [pa.array(rows, FOUND_TYPE)]


def _open(marks: pa.Scalar) -> set[int]:
    return {m["whole"] for m in marks.as_py() or () if m["open"]}


def _repeated(marks: pa.Scalar) -> set[int]:
    return {m["whole"] for m in marks.as_py() or () if m["repeated"]}


def _open_blocks(texts: pa.BinaryArray, marks: pa.ListArray) -> list[pa.Array]:
    """Blocks around the anchors that have different surroundings elsewhere."""
    from xxhash import xxh64_intdigest

    rows = []
    for text, mark in zip(texts.to_pylist(), marks):
        places = {block for blocks, *_ in blocks_of_text(text, _open(mark)) for block in blocks}
        found = Counter((xxh64_intdigest(text[b : a + LENGTH]) & CORE_BITS, block_hash(text, a, b)) for a, b in places)
        rows.append([{"core": a, "whole": b, "n": n} for (a, b), n in found.items()])
    return [pa.array(rows, FOUND_TYPE)]


def _open_strings(texts: pa.BinaryArray, marks: pa.ListArray, blocks: pa.ListArray) -> list[pa.Array]:
    """Strings of the blocks that occur in part elsewhere, each once with its number of starts."""
    rows, counts = [], []
    for text, mark, block in zip(texts.to_pylist(), marks, blocks):
        wanted, own = _open(block), [np.zeros(0, np.int64)]
        for places, _, hashes, number in blocks_of_text(text, _open(mark)):
            own.append(hashes[np.array([block_hash(text, *p) in wanted for p in places])[number]])
        strings, n = np.unique(np.concatenate(own), return_counts=True)
        rows.append(strings)
        counts.append(n)
    ends = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
    return [pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([np.concatenate(rows), np.concatenate(counts)], ["string", "n"]))]


def _cut(texts: pa.BinaryArray, marks: pa.ListArray, blocks: pa.ListArray, strings: pa.ListArray) -> list[pa.Array]:
    """Kept bytes and removed spans."""
    kept, spans = [], []
    for text, mark, block, found in zip(texts.to_pylist(), marks, blocks, strings):
        text = text or b""
        repeated, alike, edges = _repeated(mark), _repeated(block), []
        if repeated or alike or found.is_valid:
            ends = np.zeros(len(text) + 1, np.int32)
            for part in parts_of_text(text):
                for place in (part.places + part.start).tolist() if repeated else ():
                    if surroundings(text, place) in repeated:
                        ends[max(0, place - REACH)] += 1
                        ends[min(place + LENGTH, len(text))] -= 1
                if found.is_valid:
                    starts = np.flatnonzero(np.isin(part.strings, found.values.to_numpy())) + part.start
                    ends[starts] += 1
                    ends[starts + LENGTH] -= 1
            for first, last in {b for blocks, *_ in blocks_of_text(text, _open(mark)) for b in blocks} if alike else ():
                if block_hash(text, first, last) in alike:
                    ends[max(0, first)] += 1
                    ends[min(last + LENGTH, len(text))] -= 1
            gone = np.concatenate([[False], np.cumsum(ends)[:-1] > 0, [False]])
            edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2).tolist()
        spans.append([{"start": a, "end": b} for a, b in edges])
        kept.append(b"".join(text[a:b] for a, b in zip([0, *(e for _, e in edges)], [*(s for s, _ in edges), len(text)])))
    return [pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]


def _met_again(found: DataFrame, name: str) -> DataFrame:
    """``key`` and the marks of each text: which ``whole`` hashes are ``repeated``, and which are ``open``.

    Open ones share their ``core`` with another whole. Of equal wholes one text has the mark and sends what is in them;
    the others need no answer.
    """
    often = found.groupBy("core").agg(F.sum("n").alias("n")).where("n > 1").select("core")
    # Most cores occur once and stay where they are.
    maybe, _ = touched_rows(found, "core", often)
    wholes = maybe.groupBy("whole").agg(F.min("core").alias("core"), (F.sum("n") > 1).alias("repeated"), F.min("key").alias("sender"))
    wholes = stored(wholes, f"{name}-wholes")
    several = wholes.groupBy("core").count().where("count > 1").select("core", F.lit(True).alias("shared"))
    wholes = wholes.join(several, "core", "left").where("shared or repeated").select("whole", "repeated", "sender", "shared")
    met = maybe.join(wholes, "whole").withColumn("open", F.coalesce("shared", F.lit(False)) & (F.col("key") == F.col("sender")))
    return stored(met.where("open or repeated").groupBy("key").agg(F.collect_set(F.struct("whole", "open", "repeated")).alias(name)), name)


def _with_open(texts: DataFrame, marks: DataFrame, name: str) -> DataFrame:
    """Texts that have open marks, with these; no other text moves, but for a few."""
    marks = marks.where(F.exists(name, lambda m: m["open"]))
    return touched_rows(texts, "key", marks.select("key"))[0].join(marks, "key")


def without_repeats(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Per row: the struct ``document`` (columns in ``keep``), ``kept`` (the bytes left) and ``spans`` (removed, in bytes).

    A byte goes if any string of ``LENGTH`` bytes over it starts anywhere else too, in any row, repeated rows
    included. Shorter, empty and null texts stay. Strings are compared by 64-bit hashes.
    """
    keyed = docs.select(
        F.struct(*[docs[c] for c in keep or docs.columns]).alias("document"), docs[text].alias("text"), F.xxhash64(docs[text]).alias("key")
    )
    long = keyed.where(F.octet_length("text") >= LENGTH).select("text", "key")
    found = map_texts(long, "text", ["key"], FOUND, _anchors).select("document.key", F.inline("found"))
    marks = _met_again(stored(found, "anchors"), "marks")
    found = map_texts(_with_open(long, marks, "marks"), "text", ["key"], FOUND, _open_blocks, using=("marks",))
    blocks = _met_again(stored(found.select("document.key", F.inline("found")), "open-blocks"), "blocks")
    marks = stored(marks.join(blocks, "key", "left"), "marks-and-blocks")

    opened = _with_open(long, marks, "blocks")
    strings = map_texts(opened, "text", ["key"], "strings array<struct<string:long,n:long>>", _open_strings, using=("marks", "blocks"))
    strings = stored(strings.select("document.key", F.inline("strings")), "open-strings")
    often = strings.groupBy("string").agg(F.sum("n").alias("n")).where("n > 1").select("string")
    often = strings.join(often, "string").groupBy("key").agg(F.collect_set("string").alias("strings"))
    marks = marks.join(often, "key", "left")
    repeated = [F.exists(c, lambda m: m["repeated"]) for c in ("marks", "blocks")]
    marks = stored(marks.where(repeated[0] | F.coalesce(repeated[1], F.lit(False)) | F.col("strings").isNotNull()), "repeats")

    changing, others = touched_rows(keyed, "key", marks.select("key"))
    spans = "array<struct<start:long,end:long>>"
    changed = map_texts(
        changing.join(marks, "key", "left"), "text", ["document"], f"kept binary, spans {spans}", _cut, using=("marks", "blocks", "strings")
    )
    return changed.select("document.document", "kept", "spans").union(
        others.select("document", F.coalesce(F.col("text").cast("binary"), F.lit(b"")), F.array().cast(spans))
    )


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's documents measured by what is left without repeated strings of 200 bytes."""
    rows = without_repeats(read_documents(spark, tables_dir), keep=["doc_id"])
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return rows.select(
        "document.doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
