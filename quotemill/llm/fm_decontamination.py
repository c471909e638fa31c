"""Find benchmark text in training documents with an FM-index of each shard.

A phrase is a window of 13 consecutive words of a benchmark item, or the whole of a shorter item. Words
that no item has can be in no phrase: in the documents they only separate runs of known words. These runs
are indexed, one index for each batch of documents, by a Burrows-Wheeler transform with a wavelet matrix
for ranks. All phrases are searched backward at once, found rows are located by walking to sampled suffix
positions, and overlapping occurrences merge into spans.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.documents import map_texts, read_documents, stored

WINDOW = 13
#: Benchmark words searched in one pass over the documents; a larger benchmark takes several passes.
PASS_WORDS = 2_000_000
SAMPLE = 8
#: Contaminated: at least one word in this many is inside a phrase.
HIT_SHARE = 20
WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
#: Lower-cases A-Z and turns every separating byte into a space. Bytes from 128 on belong to words.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


class Phrases:
    """The phrases of benchmark items ``(item_id, text)``: word numbers from 1, ends aligned, and their items."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW) -> None:
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in (text or "").encode().translate(FOLD).split()]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[i : i + window]), set()).update([item] if item is not None else [])
        self.owners = [sorted(x) for x in owners.values()]
        self.length = np.array([len(p) for p in owners], np.int64)
        self.words = np.zeros((len(owners), window), np.int64)
        for i, phrase in enumerate(owners):
            self.words[i, window - len(phrase) :] = phrase


class FmIndex:
    """Index of runs of symbols; zero separates runs and is never searched."""

    def __init__(self, symbols: np.ndarray) -> None:
        n = len(symbols)
        self.order = _suffix_order(symbols)
        last = symbols[self.order - 1]  # the symbol before each suffix; the text starts after a separator
        starts = symbols[np.arange(n) - 1] == 0
        self.sampled = (starts | (np.arange(n) % SAMPLE == 0))[self.order]
        self.position = self.order[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1
        del self.order
        self.levels = []
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        for k in reversed(range(int(symbols.max()).bit_length())):
            bit = (last >> k & 1).astype(bool)
            ones = np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]).astype(np.int32)
            self.levels.append((k, bit, ones, n - int(ones[-1])))
            last = np.concatenate([last[~bit], last[bit]])
        # Where each symbol's run begins on the last level.
        every = np.arange(len(self.first) - 1)
        self.base = self._down(every, np.zeros(len(every), np.int64))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for k, _, ones, zeros in self.levels:
            one = ones[at]
            at = np.where(symbol >> k & 1, zeros + one, at - one)
        return at

    def before(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rows of suffixes that have ``symbol`` before the suffixes of the rows up to ``at``."""
        return self.first[symbol] + self._down(symbol, at) - self.base[symbol]

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and position of every occurrence."""
        alive = np.arange(len(phrases.length))
        window = phrases.words.shape[1]
        ends = phrases.words[:, -1]
        alive = alive[ends < len(self.first) - 1]
        low, high = self.first[ends[alive]], self.first[ends[alive] + 1]
        done = []
        for step in range(1, window + 1):
            some = low < high
            alive, low, high = alive[some], low[some], high[some]
            over = phrases.length[alive] == step
            done.append((alive[over], low[over], high[over]))
            alive, low, high = alive[~over], low[~over], high[~over]
            if not len(alive):
                break
            symbol = phrases.words[alive, window - 1 - step]
            there = symbol < len(self.first) - 1
            alive, low, high, symbol = alive[there], low[there], high[there], symbol[there]
            low, high = self.before(symbol, low), self.before(symbol, high)
        phrase, low, high = (np.concatenate(x) for x in zip(*done))
        count = high - low
        rows = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return np.repeat(phrase, count), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows."""
        position, walking, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(walking):
            stop = self.sampled[rows]
            position[walking[stop]] = self.position[self.sample_rank[rows[stop]]] + steps
            walking, rows, steps = walking[~stop], rows[~stop], steps + 1
            at, symbol = rows, np.zeros(len(rows), np.int64)
            for k, bit, ones, zeros in self.levels:
                one = bit[at]
                symbol |= one.astype(np.int64) << k
                at = np.where(one, zeros + ones[at], at - ones[at])
            rows = self.first[symbol] + at - self.base[symbol]
        return position


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix positions in order, separators counted as different symbols; sorts by doubled prefixes."""
    n = len(symbols)
    zero = symbols == 0
    rank = np.where(zero, np.cumsum(zero) - 1, symbols + int(zero.sum()))
    reach = 1
    order = np.argsort(rank, kind="stable")
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:-reach] = rank[reach:] + 1
        key = rank * (int(rank.max()) + 2) + ahead
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(n, np.int64)
        rank[order] = new
        reach *= 2
        if new[-1] == n - 1 or reach >= n:
            return order


def find_phrases(texts: list[bytes | None], phrases: Phrases) -> list[tuple]:
    """Per text: its number of words, the words inside a phrase (number and span in code points), and the items found."""
    get, shortest = phrases.numbers.get, int(phrases.length.min()) if len(phrases.length) else 0
    n_words, symbols, owner, place = [], [], [], []
    for d, text in enumerate(texts):
        words = (text or b"").translate(FOLD).split()
        n_words.append(len(words))
        known = np.fromiter((get(w, 0) for w in words), np.int64, len(words))
        cut = np.flatnonzero(np.concatenate([[True], known == 0, [True]]))
        long = np.flatnonzero(np.diff(cut) > max(shortest, 1))  # runs that can hold the shortest phrase
        keep = np.zeros(len(words) + 1, bool)
        for r in long.tolist():
            keep[cut[r] : cut[r + 1]] = True  # the run and the separator after it
        at = np.flatnonzero(keep)
        symbols.append(np.append(known, 0)[at])
        owner.append(np.full(len(at), d))
        place.append(at)
    text = np.concatenate(symbols) if symbols else np.zeros(0, np.int64)
    results = [(n, [], []) for n in n_words]
    if not shortest or not len(text):
        return results
    owner, place = np.concatenate(owner), np.concatenate(place)
    phrase, at = FmIndex(text).search(phrases)
    if not len(at):
        return results
    depth = np.bincount(at, minlength=len(text) + 1) - np.bincount(at + phrases.length[phrase], minlength=len(text) + 1)
    hit = np.flatnonzero(np.cumsum(depth)[:-1] > 0)
    pairs = np.unique(owner[at] * len(phrases.length) + phrase)
    of, which = np.divmod(pairs, len(phrases.length))
    for d in np.unique(of).tolist():
        words = place[hit[np.searchsorted(owner[hit], d) : np.searchsorted(owner[hit], d, "right")]]
        items = sorted(set().union(*(phrases.owners[p] for p in which[np.searchsorted(of, d) : np.searchsorted(of, d, "right")])))
        spans = [m.span() for m in WORD.finditer(texts[d].decode())]
        hits = [{"word": w, "start": spans[w][0], "end": spans[w][1]} for w in words.tolist()]
        results[d] = (n_words[d], hits, items)
    return results


HIT = pa.struct([("word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
FOUND = "n_words long, hits array<struct<word:long,start:long,end:long>>, items array<string>"


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None, window: int = WINDOW
) -> DataFrame:
    """Per row: the struct ``document`` (columns in ``keep``), ``n_words``, ``n_hit`` (words inside a phrase), ``items`` (ids
    found, as sorted strings), ``spans`` (merged spans of hit words, in code points) and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. Null and empty texts have no words; a repeated item counts once, and an
    item without an id is searched but not named. The benchmark goes to the executors in parts of about
    ``PASS_WORDS`` words; each part is one pass over the documents, without a shuffle.
    """
    keep = keep or docs.columns
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null").distinct()
    passes = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // (4 * PASS_WORDS)) or 1
    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("document"), docs[text].alias("text"))
    rows = rows.withColumns({"hits": F.array().cast("array<struct<word:long,start:long,end:long>>"), "items": F.array().cast("array<string>")})
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k)
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([tuple(r) for r in part.toLocalIterator()], window))

        def compute(texts: pa.BinaryArray, phrases=phrases) -> list[pa.Array]:
            n_words, hits, items = zip(*find_phrases(texts.to_pylist(), phrases.value))
            return [pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(HIT)), pa.array(items, pa.list_(pa.string()))]

        last = k == passes - 1
        found = map_texts(rows, "text", [c for c in rows.columns if not last or c != "text"], FOUND, compute)
        rows = found.select(
            "document.document",
            *([] if last else ["document.text"]),
            "n_words",
            F.array_sort(F.array_union("document.hits", "hits")).alias("hits"),
            F.array_sort(F.array_union("document.items", "items")).alias("items"),
        )
        if not last:
            rows = stored(rows.drop("n_words"), "benchmark-pass")
    step = lambda side: lambda h, i: (i + side < 0) | ~F.coalesce(F.get("hits", i + side)["word"] == h["word"] + side, F.lit(False))
    ends = lambda side, name: F.transform(F.filter("hits", step(side)), lambda h: h[name])
    spans = F.arrays_zip(ends(-1, "start").alias("start"), ends(1, "end").alias("end"))
    rows = rows.withColumn("n_hit", F.size("hits").cast("long"))
    contaminated = (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))
    return rows.select("document", "n_words", "n_hit", "items", spans.alias("spans"), contaminated.alias("contaminated"))


def cut_spans(text: Column, spans: Column) -> Column:
    """``text`` without ``spans`` (of ``find_benchmark_text``)."""
    before = lambda s, i: F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["end"])
    parts = F.transform(spans, lambda s, i: F.substring(text, (before(s, i) + 1).cast("int"), (s["start"] - before(s, i)).cast("int")))
    rest = F.substring(text, F.coalesce(F.get(spans, F.size(spans) - 1)["end"] + 1, F.lit(1)).cast("int"), F.length(text))
    return F.concat(F.array_join(parts, ""), rest)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document of the folder by the benchmark text it holds."""
    found = find_benchmark_text(
        read_documents(spark, tables_dir), read_documents(spark, tables_dir, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
