"""Grade the toxicity of documents by cumulative-link ordinal regression.

All grades share one weight for each feature; ordered thresholds cut the score into grades. Features are
the different words of a text and their first letters, hashed. The model is fitted on a bounded sample of
labelled documents and applied to all.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.documents import map_texts, read_documents

FEATURES = 1 << 20
PREFIX_BYTES = 4
#: Labelled documents the model is fitted on at most.
SAMPLE_DOCUMENTS = 12_000
EPOCHS = 12
BATCH = 64
RATE = 0.1
SHRINK = 1e-5
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def text_features(text: bytes | None) -> np.ndarray:
    """Numbers of the features a text has: its different words, and their beginnings."""
    words = set((text or b"").translate(FOLD).split())
    starts = {w[:PREFIX_BYTES] + b"*" for w in words}
    found = np.fromiter((crc32(w) for part in (words, starts) for w in part), np.int64, len(words) + len(starts))
    return np.unique(found % FEATURES)


@dataclass
class OrdinalModel:
    """``P(grade > k) = sigmoid(score - thresholds[k])``, thresholds ascending."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, features: np.ndarray) -> np.ndarray:
        """Probability to be above each grade but the last."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[features].sum(), -30, 30)))


def fit(rows: list[np.ndarray], grades: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> OrdinalModel:
    """Fit by stochastic gradient steps, scaled per weight by the gradients seen so far.

    Grades are 0, 1, ... With no rows, or one grade only, every text gets a score below the first threshold.
    """
    top = max(1, int(grades.max()) if len(grades) else 1)
    share = np.array([(np.sum(grades > k) + 0.5) / (len(grades) + 1) for k in range(top)])
    model = OrdinalModel(np.zeros(FEATURES), np.log((1 - share) / share))
    scale = _contrast(rows, grades > 0)
    seen, seen_cut = np.full(FEATURES, 1e-6), np.full(top, 1e-6)
    order = np.random.default_rng(seed)
    for _ in range(epochs if len(rows) else 0):
        for batch in np.array_split(order.permutation(len(rows)), -(-len(rows) // BATCH)):
            sizes = [len(rows[i]) for i in batch]
            flat, of = np.concatenate([rows[i] for i in batch]), np.repeat(np.arange(len(batch)), sizes)
            score = np.bincount(of, model.weights[flat] * scale[flat], len(batch))
            y, cuts = grades[batch], np.concatenate([[-np.inf], model.thresholds, [np.inf]])
            # P(y) = upper - lower, both sigmoids of a threshold less the score.
            upper, lower = (1 / (1 + np.exp(-np.clip(cuts[y + k] - score, -30, 30))) for k in (1, 0))
            slope = 1 - upper - lower  # of the negative log likelihood, by the score
            used, where = np.unique(flat, return_inverse=True)
            step = np.bincount(where, slope[of]) * scale[used] + SHRINK * model.weights[used] * len(batch)
            seen[used] += step**2
            model.weights[used] -= RATE * step / np.sqrt(seen[used])
            width = np.maximum(upper - lower, 1e-9)
            cut_step = np.zeros(top + 2)
            np.add.at(cut_step, y + 1, -upper * (1 - upper) / width)
            np.add.at(cut_step, y, lower * (1 - lower) / width)
            seen_cut += cut_step[1:-1] ** 2
            model.thresholds = np.sort(model.thresholds - RATE * cut_step[1:-1] / np.sqrt(seen_cut))
    model.weights *= scale
    return model


def _contrast(rows: list[np.ndarray], graded: np.ndarray) -> np.ndarray:
    """How far each feature's log odds between graded and other texts are from even; steps grow with it, so a
    few telling words outweigh thousands of common ones."""
    counts = []
    for side in (True, False):
        own = [r for r, g in zip(rows, graded) if g == side]
        counts.append((np.bincount(np.concatenate(own), minlength=FEATURES) if own else np.zeros(FEATURES)) + 1.0)
        counts[-1] /= len(own) + 2
    return np.abs(np.log(counts[0] / counts[1]))


def fit_on_labels(docs: DataFrame, labels: DataFrame, grade: str, text: str = "text", most: int = SAMPLE_DOCUMENTS) -> OrdinalModel:
    """Fit on at most ``most`` labelled documents, chosen by a hash of their id; null ids, texts and grades are left out."""
    chosen = labels.select(F.col("doc_id").alias("labelled"), F.col(grade).cast("int").alias("grade")).dropna()
    chosen = chosen.orderBy(F.xxhash64("labelled"), "grade").limit(most)
    rows = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["labelled"]).select("grade", docs[text].alias("text"))

    def compute(texts: pa.BinaryArray) -> list[pa.Array]:
        return [pa.array([text_features(t.as_py()).astype("<i4").tobytes() for t in texts], pa.binary())]

    found = map_texts(rows.where("text is not null"), "text", ["grade"], "features binary", compute)
    table = found.select("document.grade", "features").orderBy("grade", F.xxhash64("features")).toArrow()
    features = [np.frombuffer(f.as_py(), "<i4") for f in table["features"]]
    return fit(features, table["grade"].to_numpy().astype(np.int64))


def grade_documents(docs: DataFrame, model: OrdinalModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Per row: the struct ``document`` (columns in ``keep``), ``severity`` (expected grade) and ``grade`` (the likeliest side of
    every threshold). A null or empty text has no features and so the rate of the labels' corpus."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.BinaryArray) -> list[pa.Array]:
        above = [sent.value.above(text_features(t.as_py())) for t in texts]
        return [pa.array([float(p.sum()) for p in above]), pa.array([int((p > 0.5).sum()) for p in above], pa.int32())]

    return map_texts(docs, text, keep or docs.columns, "severity double, grade int", compute)


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade every document of the folder, with a model fitted to its toxicity labels."""
    docs = read_documents(spark, tables_dir)
    model = fit_on_labels(docs, read_documents(spark, tables_dir, "labels"), "toxic")
    return grade_documents(docs, model, keep=["doc_id"]).select(
        "document.doc_id", "severity", "grade", (F.col("grade") > 0).alias("toxic")
    )
