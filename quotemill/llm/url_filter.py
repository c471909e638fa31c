"""Accept or reject URLs by host rules, and where no rule fits by how the URL is spelled.

Two character models, one of accepted and one of rejected URLs, give the probability of each byte after
the bytes before it. A URL is rejected when the rejected ones' model explains its spelling clearly better. The
URLs that rules decide are what both models learn from, all of them: Spark counts them where they lie. However many there are,
the models stay small enough for every task, because long contexts share a fixed number of places.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.documents import map_texts, parts_of, read_documents

ALLOW, BLOCK = "allow", "block"
#: Host and path beginning, and what holds for them and for all subdomains; the longest fitting rule decides.
RULES = (
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
)
#: The limit between both verdicts is set on every fifth URL, with models of the others.
HELD_BACK = 5
#: Bytes of context at most.
ORDER = 5
#: Contexts of each length have 65,536 places. Those of up to two bytes have one each, longer ones share them.
PLACE_BITS = 16
#: Steps of a score between which the limit is set.
SCORE_STEPS = 10_000
#: Bytes scored at once.
BLOCK_BYTES = 1 << 20


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, without query and fragment; empty without ``://``."""
    at = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(rest, r"\A[^/?#]*(/[^?#]*)?", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits as a struct ``rule``, ``verdict``; of equally long ones that with the longer host."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0].index("/"))):
        own, start = rule.split("/", 1)
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


@dataclass
class SpellingModel:
    """Counts of accepted and rejected URLs (columns 0 and 1), by the number that holds a context's place and what follows it."""

    grams: np.ndarray
    gram_counts: np.ndarray
    contexts: np.ndarray
    context_counts: np.ndarray
    context_kinds: np.ndarray
    limit: float = 0.0

    def scores(self, urls: pa.BinaryArray) -> np.ndarray:
        """Mean log ratio per byte of both models, above zero for the spelling of accepted URLs; 0 without bytes."""
        data, of = _joined(urls)
        total = np.zeros(len(urls))
        for first in range(0, len(data), BLOCK_BYTES):
            start = max(first - ORDER, 0)
            part = slice(start, first + BLOCK_BYTES)
            ratio = self._ratios(data[part], of[part])[first - start :]
            total += np.bincount(of[first : first + BLOCK_BYTES], ratio, len(urls))
        return total / np.maximum(np.bincount(of, minlength=len(urls)), 1)

    def _ratios(self, data: np.ndarray, of: np.ndarray) -> np.ndarray:
        chance = np.full((len(data), 2), 1 / 256)
        for order in range(ORDER + 1):
            gram, context = _keys(data, of, order)
            n = _look_up(self.contexts, self.context_counts, context)
            kinds = _look_up(self.contexts, self.context_kinds, context)
            # Witten-Bell smoothing: the more kinds of bytes have followed a context, the more weight its shorter one gets.
            seen = _look_up(self.grams, self.gram_counts, gram)
            chance = np.where(n > 0, (seen + kinds * chance) / np.maximum(n + kinds, 1), chance)
        return np.log(chance[:, 0]) - np.log(chance[:, 1])


def _joined(urls: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes one after another, and the number of the URL that each belongs to."""
    values = [u or b"" for u in urls.to_pylist()]
    return np.frombuffer(b"".join(values), np.uint8), np.repeat(np.arange(len(values)), [len(v) for v in values])


def _keys(data: np.ndarray, of: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Per byte: the number of its ``order`` bytes of context with it, and that of the context alone.

    Bytes before the start of a URL count as zero. Contexts that share a place count as one.
    """
    context = np.zeros(len(data), np.int64)
    for back in range(order, 0, -1):
        before = np.zeros(len(data), np.int64)
        before[back:] = np.where(of[back:] == of[:-back], data[:-back], 0) if back < len(data) else 0
        context = context << 8 | before
    if order * 8 > PLACE_BITS:
        context = (context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PLACE_BITS)).view(np.int64)
    context |= order << PLACE_BITS
    return context << 8 | data, context


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], 0)


def _counted(urls: pa.BinaryArray, column: int, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each context and following byte occur in ``urls``: their numbers, and the counts in one of several columns."""
    data, of = _joined(urls)
    found = [np.unique(_keys(data, of, order)[0], return_counts=True) for order in range(ORDER + 1)]
    keys = np.concatenate([k for k, _ in found])
    counts = np.zeros((len(keys), columns), np.int64)
    counts[:, column] = np.concatenate([n for _, n in found])
    return keys, counts


def _model(keys: np.ndarray, counts: np.ndarray) -> SpellingModel:
    """The models that follow from counts; one without URLs gives every byte the same chance."""
    keys, counts = keys[counts.any(1)], counts[counts.any(1)]
    if not len(keys):
        return SpellingModel(np.array([-1]), np.zeros((1, 2)), np.array([-1]), np.zeros((1, 2)), np.zeros((1, 2)))
    contexts, both = _summed(keys >> 8, np.hstack([counts, counts > 0]))
    return SpellingModel(keys, counts, contexts, both[:, :2], both[:, 2:])


def _limit(scores: np.ndarray, counts: np.ndarray) -> float:
    """The limit at which the smallest shares of accepted and rejected URLs (columns of ``counts``) lie on the wrong side.

    ``scores`` are different and in order. Without URLs of both kinds the limit is 0.
    """
    if not len(scores) or not counts.sum(0).all():
        return 0.0
    cuts = np.concatenate([[scores[0]], (scores[1:] + scores[:-1]) / 2, [scores[-1] + 1 / SCORE_STEPS]])
    below = np.vstack([[0, 0], counts.cumsum(0)]) / counts.sum(0)
    wrong = below[:, 0] + 1 - below[:, 1]
    best = np.flatnonzero(wrong == wrong.min())
    return float(cuts[best[len(best) // 2]])


def fit(accepted: list[bytes], rejected: list[bytes]) -> SpellingModel:
    """Fit on URLs in memory, as :func:`fit_on_rules` does on those of a table."""
    sides = [pa.array(urls, pa.binary()) for urls in (accepted, rejected)]
    held = [pa.array(urls[::HELD_BACK], pa.binary()) for urls in (accepted, rejected)]
    keys, counts = _summed(*map(np.concatenate, zip(*[_counted(u, i, 4) for i, u in enumerate(sides + held)])))
    first, model = _model(keys, counts[:, :2] - counts[:, 2:]), _model(keys, counts[:, :2])
    scores = [np.rint(first.scores(urls) * SCORE_STEPS).astype(np.int64) for urls in held]
    steps, numbers = _summed(np.concatenate(scores), np.repeat(np.eye(2, dtype=np.int64), [len(x) for x in scores], 0))
    model.limit = _limit(steps / SCORE_STEPS, numbers)
    return model


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the sums of their rows of counts."""
    different, of = np.unique(keys, return_inverse=True)
    return different, np.stack([np.bincount(of, c, len(different)) for c in counts.T], 1).astype(np.int64)


def _count_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of one task's URLs: accepted and rejected ones that are not held back, then those that are."""
    keys, counts = np.empty(0, np.int64), np.empty((0, 4), np.int64)
    for batch in batches:
        for part in parts_of(batch, 0, BLOCK_BYTES):
            column = part.column(1).to_numpy(zero_copy_only=False)
            own = [_counted(part.column(0).filter(pa.array(column == c)), c, 4) for c in range(4)]
            keys, counts = _summed(*map(np.concatenate, zip((keys, counts), *own)))
    yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, counts.T.copy())], ["key", "n0", "n1", "n2", "n3"])


def fit_on_rules(urls: DataFrame, url: str = "url", rules: Sequence[tuple[str, str]] = RULES) -> SpellingModel:
    """Fit on all different URLs that a rule decides.

    Spark counts them, and scores those held back to set the limit. Only sums by place and by step of the score reach the driver;
    their number does not depend on that of the URLs.
    """
    text = urls[url]
    judged = urls.select(text.alias("url"), fitting_rule(*url_parts(text), rules)["verdict"].alias("verdict"))
    held = F.pmod(F.xxhash64("url"), F.lit(HELD_BACK)) == 0
    kind = (F.col("verdict") == BLOCK).cast("int") + F.when(held, 2).otherwise(0)
    known = judged.where(F.col("verdict").isNotNull()).distinct().select(F.col("url").cast("binary").alias("url"), kind.alias("kind"))
    numbers = ["n0", "n1", "n2", "n3"]
    sums = known.mapInArrow(_count_urls, "key long, " + ", ".join(f"{n} long" for n in numbers)).groupBy("key")
    found = sums.agg(*[F.sum(n).alias(n) for n in numbers]).orderBy("key").toArrow()
    keys, counts = found["key"].to_numpy(), np.stack([found[n].to_numpy() for n in numbers], 1)
    first, model = _model(keys, counts[:, :2]), _model(keys, counts[:, :2] + counts[:, 2:])

    sent = urls.sparkSession.sparkContext.broadcast(first)
    scored = map_texts(known.where("kind >= 2"), "url", ["kind"], "score double", lambda texts: [pa.array(sent.value.scores(texts))])
    step = F.rint(F.col("score") * SCORE_STEPS).cast("long").alias("step")
    sides = [F.count_if(F.col("document.kind") == k).alias(f"n{k}") for k in (2, 3)]
    steps = scored.groupBy(step).agg(*sides).orderBy("step").toArrow()
    model.limit = _limit(steps["step"].to_numpy() / SCORE_STEPS, np.stack([steps["n2"].to_numpy(), steps["n3"].to_numpy()], 1))
    return model


def judge_urls(
    urls: DataFrame, model: SpellingModel, url: str = "url", keep: list[str] | None = None, rules: Sequence[tuple[str, str]] = RULES
) -> DataFrame:
    """Per row: the struct ``document`` (columns in ``keep``, all by default), ``host``, ``path``, ``rule`` (null if none fits),
    ``score`` (mean log ratio per byte, for accepted URLs above the model's limit) and ``verdict``.

    A null or empty URL has the score 0. Repeated rows are judged alike; an empty table gives an empty table.
    """
    sent = urls.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.BinaryArray) -> list[pa.Array]:
        return [pa.array(sent.value.scores(texts))]

    rows = urls.select(F.struct(*[urls[c] for c in keep or urls.columns]).alias("row"), urls[url].alias("url"))
    scored = map_texts(rows, "url", ["row", "url"], "score double", compute)
    host, path = url_parts(F.col("document.url"))
    parts = scored.select(F.col("document.row").alias("document"), "score", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("fitting", fitting_rule(F.col("host"), F.col("path"), rules))
    spelled = F.when(F.col("score") >= model.limit, ALLOW).otherwise(BLOCK)
    return ruled.select(
        "document", "host", "path", F.col("fitting.rule").alias("rule"), "score", F.coalesce("fitting.verdict", spelled).alias("verdict")
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page of the folder."""
    pages = read_documents(spark, tables_dir, "pages")
    judged = judge_urls(pages, fit_on_rules(pages), keep=["page_id"])
    return judged.select("document.page_id", "host", "path", "rule", "verdict", "score")
