"""How fluent documents are by the rest of the corpus: stupid-backoff scores from n-gram counts.

Documents are dealt into batches of bounded size. A batch asks once for each of its different n-grams, whatever the
number of documents that have it; the count tables, partitioned by the n-grams' hashes, answer with the counts of the
corpus. So a common n-gram costs one question a batch, and questions travel as sorted hashes that pack well. A word
whose n-gram no other text has falls back to the next shorter one, at a discount each time, and in the end to the word alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.documents import give_back_memory, read_documents, stored, touched_rows

#: Words in the longest n-grams that documents are scored by.
ORDER = 3
BACKOFF = 0.4
START = b"\n"
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text in a batch, on average.
BATCH_BYTES = 4 << 20
#: Bits by which hashes are wider than the number of bytes in the corpus. There are fewer n-grams than bytes, so that at
#: any size fewer than one n-gram in 65,536 has the hash of another.
SPARE_BITS = 16

QUESTIONS = "batch long, bucket long, grams binary, uses binary, ends binary"
ANSWERS = "batch long, bucket long, uses binary, ends binary"
SCORES = "n_words long, n_backoff long, log_sum double"


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed: the first bytes of all, then the second ones and so on, as high bytes are mostly equal."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers of :func:`packed`, without a sign."""
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").ravel()


@dataclass
class Grams:
    """The n-grams of a batch of texts, up to ``order`` words.

    ``place[k]`` gives for each position, start marks included, where its n-gram of k + 1 words is in ``grams``. ``uses`` counts
    how often an n-gram ends in a word, ``ends`` how much less often a word follows it.
    """

    text: np.ndarray
    is_word: np.ndarray
    place: list[np.ndarray]
    grams: np.ndarray
    uses: np.ndarray
    ends: np.ndarray


def grams_of(texts: list[bytes], order: int, width: int = 64) -> Grams:
    """All n-grams of the texts, lower case, as hashes of ``width`` bits; the first words of a text follow ``order - 1`` start marks."""
    from xxhash import xxh64_intdigest

    hashes, rows = {}, []
    marks = np.full(order - 1, xxh64_intdigest(START), np.uint64)
    for text in texts:
        words = text.lower().split()
        hashes.update({w: xxh64_intdigest(w) for w in set(words) if w not in hashes})
        rows += [marks, np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))] if words else [marks[:0]] * 2
    lengths = np.array([len(r) for r in rows], np.int64)
    word = np.concatenate([*rows, marks[:0]])
    text = np.repeat(np.arange(len(rows)) // 2, lengths)
    is_word = np.repeat(np.arange(len(rows)) % 2 == 1, lengths)
    leads = np.append(is_word[1:], False) & np.append(text[1:] == text[:-1], False) if len(word) else is_word
    gram, kept, found = word, [], []
    for k in range(1, order + 1):
        # Only words end an n-gram; a start mark matters as the last word before the first one.
        kept.append(np.flatnonzero(is_word | leads if k < order else is_word))
        found.append(gram[kept[-1]] >> np.uint64(64 - width))
        before = np.concatenate([marks[:1], gram])[: len(gram)]
        gram = (before ^ (before >> np.uint64(29))) * FACTOR + word
    grams, where = np.unique(np.concatenate(found), return_inverse=True)
    count = lambda what: np.bincount(where, np.concatenate([what[chosen] for chosen in kept]), len(grams)).astype(np.int64)
    place = [np.zeros(len(word), np.int64) for _ in kept]
    for to, chosen, part in zip(place, kept, np.split(where, np.cumsum([len(c) for c in kept])[:-1])):
        to[chosen] = part
    return Grams(text, is_word, place, grams, count(is_word), count(is_word) - count(leads))


def own_counts(place: np.ndarray, text: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """How often the text of each word has the word's n-gram."""
    own, several = np.ones(len(place), np.int64), np.flatnonzero(uses[place] > 1)
    _, group, n = np.unique(place[several] * (text.max(initial=0) + 1) + text[several], return_inverse=True, return_counts=True)
    own[several] = n[group]
    return own


def score_batch(found: Grams, uses: np.ndarray, ends: np.ndarray, n_texts: int) -> list[np.ndarray]:
    """For each text its words, those scored by themselves, and the sum of all logarithms, without the size of the corpus."""
    at = np.flatnonzero(found.is_word)
    text, order = found.text[at], len(found.place)
    others = lambda k: uses[found.place[k][at]] - own_counts(found.place[k][at], text, found.uses)
    length = np.ones(len(at), np.int64)
    logs = np.log(np.maximum(others(0), 1))
    for k in range(1, order):
        count = others(k)
        known = np.flatnonzero(count > 0)
        before = found.place[k - 1][at[known] - 1]
        logs[known] = np.log(count[known]) - np.log(uses[before] - ends[before])
        length[known] = k + 1
    logs += (order - length) * np.log(BACKOFF)
    return [np.bincount(text, minlength=n_texts), np.bincount(text[length == 1], minlength=n_texts), np.bincount(text, logs, n_texts)]


def score_documents(docs: DataFrame, text: str = "text", order: int = 2) -> DataFrame:
    """Per different ``doc_id`` and text: ``doc_id``, ``n_words``, ``n_backoff`` (words scored by themselves) and ``score``, the mean
    natural logarithm of the backoff scores; null without words.

    With c as counts over the corpus, a word is scored by the longest n-gram up to ``order`` words that ends with it and that
    another text has: ``(c(n-gram) - own) / c(its words before the last)``, or else by ``(c(word) - own) / c(all)``; times ``BACKOFF``
    for each word that the n-gram is shorter than ``order``. A word that no other text has counts as if one had it once.
    Rows that agree in id and text are one document; copies under other ids count as other texts.
    """
    rows = docs.select("doc_id", docs[text].cast("binary").alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    repeated = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    maybe_repeated, single = touched_rows(rows, "key", repeated)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_batches = size // BATCH_BYTES + 1
    bits, width = int(n_batches - 1).bit_length(), min(64, int(size).bit_length() + SPARE_BITS)
    batches = maybe_repeated.distinct().unionByName(single).select(F.pmod("key", F.lit(n_batches)).alias("batch"), "doc_id", "text")

    def texts_of(table: pa.Table) -> list[bytes]:
        return [t or b"" for t in table["text"].to_pylist()]

    def ask(table: pa.Table) -> pa.Table:
        """The n-grams of a batch, split by the first bits of their hashes."""
        found = grams_of(texts_of(table), order, width)
        edges = np.searchsorted(found.grams, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(width - bits)) if bits else []
        split = lambda values: np.split(values, edges)
        steps = [packed(np.diff(part, prepend=np.uint64(0))) for part in split(found.grams)]
        columns = [steps, *([packed(part) for part in split(values)] for values in (found.uses, found.ends))]
        batch = [table["batch"][0].as_py()] * len(steps)
        asked = pa.table([batch, list(range(len(steps))), *columns], ["batch", "bucket", "grams", "uses", "ends"])
        give_back_memory()
        return asked

    def answer(table: pa.Table) -> pa.Table:
        """Counts over all batches, in the order in which each batch asked."""
        grams = [np.cumsum(unpacked(g), dtype=np.uint64) for g in table["grams"].to_pylist()]
        ends = np.cumsum([len(g) for g in grams])[:-1]
        _, where = np.unique(np.concatenate(grams), return_inverse=True)
        columns = []
        for name in ("uses", "ends"):
            # Sums of whole numbers below 2^53 are exact.
            total = np.bincount(where, np.concatenate([unpacked(u) for u in table[name].to_pylist()]).view(np.int64)).astype(np.int64)
            columns.append([packed(part) for part in np.split(total[where], ends)])
        answered = pa.table([table["batch"], table["bucket"], *columns], ["batch", "bucket", "uses", "ends"])
        give_back_memory()
        return answered

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts, answers = texts_of(table), answers.sort_by("bucket")
        uses, ends = (np.concatenate([unpacked(a) for a in answers[c].to_pylist()]).view(np.int64) for c in ("uses", "ends"))
        scores = score_batch(grams_of(texts, order, width), uses, ends, len(texts))
        give_back_memory()
        return pa.table([table["doc_id"], *scores], ["doc_id", "n_words", "n_backoff", "log_sum"])

    questions = batches.groupBy("batch").applyInArrow(ask, QUESTIONS)
    answers = questions.groupBy("bucket").applyInArrow(answer, ANSWERS)
    result = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SCORES}"
    scored = stored(batches.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(score, result), "ngram-scores")
    total = scored.agg(F.sum("n_words")).first()[0] or 1
    mean = (F.col("log_sum") - F.col("n_backoff") * F.log(F.lit(float(total)))) / F.col("n_words")
    return scored.select("doc_id", "n_words", "n_backoff", F.when(F.col("n_words") > 0, mean).alias("score"))


def fluency_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of the folder by the n-gram counts of all."""
    return score_documents(read_documents(spark, tables_dir), order=ORDER)
