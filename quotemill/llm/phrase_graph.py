"""Find word groups that belong together, from a weighted de Bruijn graph of the corpus.

An edge of the graph is a run of as many words as the longest phrase has; it leads from the node of its first
words to that of its last ones. Only edges are counted in the texts. A shorter phrase occurs as often as edges
leave its node, and once more for each piece of text that ends with it, so its count is a sum over edges.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.llm.documents import give_back_memory, parts_of, read_documents, stored

#: Words of the longest phrase, and so of an edge.
LONGEST = 3
MIN_COUNT = 10
#: A phrase goes if a longer one takes up at least this share of its occurrences.
CONTAINED_PERCENT = 50
TOP = 2000
BATCH_BYTES = 8 << 20
ROWS_AT_ONCE = 1 << 16
BUCKET_BITS = 20
#: A bucket with more than one in so many edges is busy; every 16th edge of the first batches is looked at.
SHARES = 256
SAMPLE_STEP, SAMPLE_EDGES = 16, 1 << 16
SCORE_SCALE = 1_000_000
#: A-Z become small, tabs count as spaces, and these marks end a piece: . , ; : ! ? and line breaks.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[9] = 32
FOLD[[ord(c) for c in ".,;:!?\n\v\f\r"]] = 10


def _words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """All words in order, the number of the piece that holds each, and that of its text."""
    # Taking all rows gives a copy whose buffers begin with the first of them.
    texts = texts.fill_null("").cast(pa.large_string()).take(pa.array(np.arange(len(texts))))
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
    data = FOLD[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: ends[-1]]]
    gap = (data == 32) | (data == 10)
    first = np.zeros(len(data) + 1, bool)
    first[ends] = True
    begins = np.flatnonzero(~gap & (first[:-1] | np.concatenate([[True], gap[:-1]])[: len(data)]))
    stops = np.flatnonzero(~gap & (first[1:] | np.concatenate([gap[1:], [True]])[: len(data)])) + 1
    text = np.searchsorted(ends, begins, "right") - 1
    piece = np.cumsum(data == 10)[begins] + text if len(begins) else begins
    # Every second string between these borders is a word; the others are what lies between two words.
    borders = np.stack([begins, stops], 1).ravel()
    cut = pa.LargeStringArray.from_buffers(max(len(borders) - 1, 0), pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(data))
    return cut.take(pa.array(np.arange(0, len(cut), 2))), piece, text


def count_edges(langs: pa.StringArray, texts: pa.StringArray, longest: int = LONGEST, busy: Sequence[int] = ()) -> pa.RecordBatch:
    """Different runs of ``longest`` words (``words``, joined by spaces) with their language, count ``n`` and ``bucket``.

    A run also begins at each of the last words of a piece; there it has fewer words. All edges from one node share a
    bucket, but for those in ``busy`` ones: they are dealt over buckets below zero.
    """
    words, piece, text = _words(texts)
    words, langs = words.dictionary_encode(), langs.dictionary_encode()
    codes, kinds = words.indices.to_numpy().astype(np.int64) + 1, len(words.dictionary) + 1
    key = langs.indices.to_numpy()[text].astype(np.int64) if len(text) else np.zeros(0, np.int64)
    columns, bound = [key], len(langs.dictionary)
    for ahead in range(longest):
        later, rest = np.zeros(len(codes), np.int64), max(len(codes) - ahead, 0)
        later[:rest] = np.where(piece[ahead:] == piece[:rest], codes[ahead:], 0)
        if bound * kinds >= 1 << 62:
            different, key = np.unique(key, return_inverse=True)
            bound = len(different)
        key, bound = key * kinds + later, bound * kinds
        columns.append(later)
    _, at, n = np.unique(key, return_index=True, return_counts=True)
    lang, *parts = (c[at] for c in columns)
    hashes = np.concatenate([np.zeros(1, np.uint64), hash_array(words.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)])
    bucket = np.zeros(len(n), np.uint64)
    for i, part in enumerate(parts):
        if i == longest - 1:
            place = (bucket >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        bucket = (bucket ^ hashes[part]) * np.uint64(0x9E3779B97F4A7C15)
    dealt = -1 - (bucket >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    bucket = np.where(np.isin(place, np.array(busy, np.int32)), dealt, place)
    texts_of = [words.dictionary.take(pa.array(p - 1, pa.int64(), mask=p == 0)) for p in parts]
    joined = pc.binary_join_element_wise(*texts_of, pa.scalar(" ", pa.large_string()), null_handling="skip")
    columns = [langs.dictionary.take(pa.array(lang)), joined.cast(pa.string()), pa.array(n, pa.int64()), pa.array(bucket)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "words", "n", "bucket"])


def graph_edges(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, busy: Sequence[int] = ()) -> DataFrame:
    """``count_edges`` of each batch of texts, with ``und`` for a null language. Null texts have no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_of(batch, 1, BATCH_BYTES):
                found = count_edges(part.column(0), part.column(1).cast(pa.string()), longest, busy)
                for first in range(0, found.num_rows, ROWS_AT_ONCE):
                    yield found.slice(first, ROWS_AT_ONCE)
                del found
                give_back_memory()

    rows = docs.select(F.coalesce(docs[lang], F.lit("und")).alias("lang"), docs[text].cast("binary").alias("text"))
    return rows.mapInArrow(count, "lang string, words string, n long, bucket int")


def busy_buckets(edges: DataFrame) -> list[int]:
    """Buckets with more than one in ``SHARES`` edges of a bounded sample. They only decide how evenly tasks are loaded."""
    sample = edges.where(F.hash("words") % SAMPLE_STEP == 0).select("bucket").take(SAMPLE_EDGES)
    return [bucket for bucket, n in Counter(r["bucket"] for r in sample).items() if n * SHARES > len(sample)]


def frequent_phrases(edges: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``words``, ``size`` (in words) and ``n`` of all phrases of up to ``longest`` words that occur often enough.

    A row per language with no words has the number of all its words as ``n``. Edges are shuffled once, by their bucket, so
    that the flow of a node is summed up where its edges are.
    """
    often = F.col("n") >= min_count
    size = F.length("words") - F.length(F.replace("words", F.lit(" "))) + 1
    # Batches send each of their edges once, in an order that packs well; adding up before the shuffle would only mix it.
    level = edges.repartition("bucket").groupBy("bucket", "lang", "words").agg(F.sum("n").alias("n"))
    # All edges go on as flow of their node, and frequent ones also by themselves.
    flow, both = F.array(F.lit(False)), F.array(F.lit(False), F.lit(True))
    level = level.withColumn("done", F.explode(F.when(often & (size == longest), both).otherwise(flow)))
    node = F.when(F.col("done"), F.col("words")).otherwise(F.substring_index("words", " ", longest - 1))
    level = level.groupBy("bucket", "lang", node.alias("words"), "done").agg(F.sum("n").alias("n"))
    for k in range(longest - 1, 0, -1):
        # Runs that end with their piece already have the name of the node that they count for. Flows that are dealt over
        # several buckets meet in the next sum.
        complete = F.col("done") | ((size == k) & (often | (F.col("bucket") < 0)))
        shorter = F.struct(F.substring_index("words", " ", k - 1).alias("words"), "n", F.lit(False).alias("done"))
        parts = F.array(F.when(complete, F.struct("words", "n", F.lit(True).alias("done"))), F.when(~F.col("done"), shorter))
        level = level.select("lang", F.inline(F.array_compact(parts)))
        level = level.groupBy("lang", "words", "done").agg(F.sum("n").alias("n")).withColumn("bucket", F.lit(0))
    phrases = level.select("lang", "words", F.when(F.col("words") == "", 0).otherwise(size).alias("size"), "n")
    return stored(phrases.where(often | (F.col("size") == 0)), "frequent-phrases")


def compact_paths(edges: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Join edges (``lang``, ``words``) that follow each other without a branch: ``lang``, ``words``, ``path`` (the first edge of
    its path) and ``path_words`` (how many words the whole path has).

    A node inside a path has one edge to it and one from it. Each round doubles how far an edge looks back, so a path of n
    edges takes log2(n) rounds. Edges of a ring without a beginning stay single. Rounds are stored, to keep plans short.
    """
    edges = edges.select("lang", "words")
    node = lambda start: F.substring_index("words", " ", start * (longest - 1))
    single = lambda side, name: (
        edges.groupBy("lang", node(side).alias("node")).agg(F.count("*").alias(f"n_{name}"), F.min("words").alias(name)).where(f"n_{name} = 1")
    )
    links = single(-1, "up").join(single(1, "words"), ["lang", "node"]).where("up <> words")
    # Edges without a link are the first of their path and need no rounds.
    state, moving = stored(links.select("lang", "words", "up", F.lit(1).cast("long").alias("steps")), "phrase-paths"), None
    while True:
        above = state.select("lang", F.col("words").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        moved = F.col("next").isNotNull()
        state = state.join(above, ["lang", "up"], "left").select(
            "lang", "words", F.coalesce("next", "up").alias("up"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), moved.alias("moved")
        )
        state = stored(state, "phrase-paths")
        before, moving = moving, state.where("moved").count()
        if moving in (0, before):
            break
    # The paths have ended; what still moves goes round in a ring.
    ends = edges.join(state.where("not moved"), ["lang", "words"], "left").select(
        "lang", "words", F.coalesce("up", "words").alias("path"), F.coalesce("steps", F.lit(0)).alias("steps")
    )
    lengths = ends.groupBy("lang", "path").agg((F.max("steps") + longest).alias("path_words"))
    return ends.join(lengths, ["lang", "path"]).select("lang", "words", "path", "path_words")


def score_phrases(phrases: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Every phrase of two or more words with its weakest cut.

    ``phrase``, ``a`` (its count), ``l`` and ``r`` (counts of both parts), ``score`` (a * a / (l * r) in millionths, rounded down) and
    ``n`` (words of the language). Of equally weak cuts the first counts.
    """
    counts = phrases.select("lang", "words", "n")
    cuts = phrases.where("size > 1").select(
        "lang", F.col("words").alias("phrase"), F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    )
    part = lambda count: F.expr(f"substring_index(phrase, ' ', {count})")
    cuts = cuts.withColumns({"left": part("cut"), "right": part("cut - size")})
    for side in ("left", "right"):
        cuts = cuts.join(counts.select("lang", F.col("words").alias(side), F.col("n").alias(side[0])), ["lang", side])
    # Decimals hold products of counts up to 10^16 exactly.
    wide = lambda c: F.col(c).cast("decimal(16,0)")
    cuts = cuts.withColumn("above", wide("a") * wide("a") * F.lit(SCORE_SCALE).cast("decimal(7,0)")).withColumn("below", wide("l") * wide("r"))
    cuts = cuts.withColumn("score", F.expr("above div below"))
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("weakest"))
    totals = phrases.where("size = 0").select("lang", "n")
    return weakest.join(F.broadcast(totals), "lang").select("lang", "phrase", "weakest.a", "weakest.l", "weakest.r", "n", "weakest.score")


def mine_phrases(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    longest: int = LONGEST,
    min_count: int = MIN_COUNT,
    contained_percent: int = CONTAINED_PERCENT,
    top: int = TOP,
) -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score`` and ``path_words``.

    Phrases that mostly occur within a longer one are left out. ``path_words`` tells collocations from boilerplate: it is the
    length of the longest passage without a branch that a phrase runs through, or null if it is part of no frequent edge.
    Repeated rows count each time; an empty table, or one of null texts, gives no phrases.
    """
    busy = busy_buckets(graph_edges(docs, text, lang, longest))
    phrases = frequent_phrases(graph_edges(docs, text, lang, longest, busy), longest, min_count)
    paths = compact_paths(phrases.where(F.col("size") == longest), longest)
    longer = phrases.where("size > 1").join(paths, ["lang", "words"], "left").select("lang", "words", "size", "n", "path_words")
    pieces = longer.withColumn("part_size", F.explode(F.sequence(F.lit(2), F.col("size")))).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part_size") + 1))
    )
    phrase = F.array_join(F.slice(F.split("words", " "), F.col("start"), F.col("part_size")), " ")
    around = pieces.groupBy("lang", phrase.alias("phrase")).agg(
        F.max(F.when(F.col("part_size") < F.col("size"), F.col("n"))).alias("n_longer"), F.max("path_words").alias("path_words")
    )
    scored = score_phrases(phrases, longest).join(around, ["lang", "phrase"])
    scored = scored.where(F.coalesce(100 * F.col("n_longer") < contained_percent * F.col("a"), F.lit(True)))
    best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", best.cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "path_words"
    )


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of two or three words of each language in the folder's documents."""
    return mine_phrases(read_documents(spark, tables_dir))
