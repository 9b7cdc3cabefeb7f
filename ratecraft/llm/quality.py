"""Score documents for quality with naive Bayes support vectors.

A text is the set of its character n-grams. Each n-gram counts with the log of how much
more often good texts hold it than bad ones, and a linear model with hinge loss is fitted
to those values by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import inputs

BUCKETS = 1 << 18
NGRAM_BYTES = (1, 2, 3, 4)
#: Labelled documents to learn from, per class.
TRAIN_PER_CLASS = 4000
SMOOTHING = 1.0
COST = 0.1
EPOCHS = 20


def text_ngrams(text: str | None) -> np.ndarray:
    """The distinct n-grams of the UTF-8 bytes of ``text``, as sorted bucket numbers.

    Two more indicators say that a word follows itself somewhere, and that this is true of
    at least every tenth word. A null text is an empty one.
    """
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    seen = np.zeros(BUCKETS, bool)
    code = np.zeros(len(raw), np.uint32)
    for n in range(1, max(NGRAM_BYTES) + 1):
        code = code[:len(raw) - n + 1] * np.uint32(257) + raw[n - 1:] + np.uint32(1)
        if len(code) == 0:
            break
        if n in NGRAM_BYTES:
            seen[(code * np.uint32(2654435761)) >> np.uint32(14)] = True
    words = text.split()
    repeats = sum(map(str.__eq__, words, words[1:]))
    seen[0] = repeats > 0
    seen[1] = repeats * 10 > len(words)
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class QualityModel:
    """Weight per n-gram, bias, and the slope and shift that turn a margin into a score."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, ngrams: np.ndarray) -> float:
        return float(self.weights[ngrams].sum()) / max(1.0, len(ngrams)) ** 0.5 + self.bias

    def score(self, ngrams: np.ndarray) -> float:
        return 1.0 / (1.0 + float(np.exp(-np.clip(self.slope * self.margin(ngrams) + self.shift, -30, 30))))


def fit_quality(examples: list[np.ndarray], good: np.ndarray, cost: float = COST,
                epochs: int = EPOCHS, seed: int = 7) -> QualityModel:
    """Fit the model to n-gram sets and their labels (True: good).

    With one class only, or no example at all, every text scores the share of good
    examples (0.5 without any).
    """
    good = np.asarray(good, bool)
    if good.all() or not good.any():
        share = np.clip(good.mean(), 1e-3, 1 - 1e-3) if len(good) else 0.5
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0, 1.0, float(np.log(share / (1 - share))))
    counts = np.full((2, BUCKETS), SMOOTHING)
    for ngrams, y in zip(examples, good):
        counts[int(y), ngrams] += 1
    ratio = np.log(counts[1] / (good.sum() + 2 * SMOOTHING)) - np.log(counts[0] / ((~good).sum() + 2 * SMOOTHING))

    rows = [(ratio[x] / max(1.0, len(x)) ** 0.5) for x in examples]
    norm = np.array([r @ r + 1.0 for r in rows])
    sign = np.where(good, 1.0, -1.0)
    # Each class weighs the same in total.
    limit = cost * np.where(good, len(good) / good.sum() / 2, len(good) / (~good).sum() / 2)
    dual, weights, bias = np.zeros(len(rows)), np.zeros(BUCKETS), 0.0
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            gradient = sign[i] * (weights[examples[i]] @ rows[i] + bias) - 1.0
            new = min(max(dual[i] - gradient / norm[i], 0.0), limit[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[examples[i]] += step * rows[i]
                bias += step
                dual[i] = new
    model = QualityModel((weights * ratio).astype(np.float32), bias)
    margins = np.array([model.margin(x) for x in examples])
    model.slope, model.shift = fit_logistic(margins, good)
    return model


def fit_logistic(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to the chance of being good."""
    x = np.stack([margins, np.ones_like(margins)], 1)
    n1, n0 = good.sum(), (~good).sum()
    aim = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    at = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at = at - np.linalg.solve(hessian, x.T @ (p - aim) + 1e-3 * (at - [1.0, 0.0]))
    return float(at[0]), float(at[1])


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality) of documents that are not held out.

    About ``per_class`` labelled documents of each class are read, whole. Null labels and
    labels without a document are left out.
    """
    usable = labels.filter(F.col("quality").isin(0, 1) & ~inputs.held_out()).select("doc_id", "quality")
    chosen = inputs.sampled(usable, "quality", per_class).dropDuplicates(["doc_id"])

    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_ngrams(t).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], pa.array(found, pa.binary())],
                                             ["doc_id", "quality", "ngrams"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", "text")
            .mapInArrow(ngrams, "doc_id bigint, quality int, ngrams binary").toPandas().sort_values("doc_id"))
    return fit_quality([np.frombuffer(x, np.int32) for x in rows["ngrams"]], rows["quality"].to_numpy() == 1)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score the whole text of every row of ``docs``: doc_id and score (0 to 1)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text_ngrams(t)) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good is each document, as people labelled some of them?"""
    docs = inputs.read(spark, data_dir, "documents")
    model = train_quality(docs, inputs.read(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", inputs.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
