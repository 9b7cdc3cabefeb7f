"""Name the language of a text with a small convolutional network over its bytes.

Filters of several widths slide over windows of fixed length. Each filter keeps its
strongest response in the window, and a softmax over those gives the chance of each
language. A text is cut into windows from end to end and gets the mean of their chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import inputs

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled documents to learn from, per language, one window of each.
TRAIN_PER_LANGUAGE = 1500
EPOCHS = 4
BATCH = 64
RATE = 0.01


@dataclass
class ByteNetwork:
    """``filters[i]`` holds, for each place in a filter and each byte, the filters' weights."""

    languages: list[str]
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    dense: np.ndarray
    dense_bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], seed: int = 3) -> "ByteNetwork":
        rng = np.random.default_rng(seed)
        pooled = FILTERS * len(WIDTHS)
        return cls(languages, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                   [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                   rng.normal(0, pooled ** -0.5, (pooled, len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """What each filter says at each place of each window; a byte picks its weights."""
        found, windows = [], windows.astype(np.intp)
        for weights in self.filters:
            places = windows.shape[1] - len(weights) + 1
            total = weights[0].take(windows[:, :places], axis=0, mode="clip")
            for i in range(1, len(weights)):
                total += weights[i].take(windows[:, i:i + places], axis=0, mode="clip")
            found.append(total)
        return found

    def pool(self, windows: np.ndarray) -> np.ndarray:
        strongest = [highest(r) + b for r, b in zip(self.responses(windows), self.biases)]
        return np.maximum(np.concatenate(strongest, axis=1), 0)

    def chances(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.dense + self.dense_bias
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and chance of each text; undetermined with chance 1 if it has no letter."""
        results = [(UNDETERMINED, 1.0 if self.languages else 0.0)] * len(texts)
        owners, parts = [], []
        for i, text in enumerate(texts):
            if self.languages and text and any(map(str.isalpha, text)):
                parts.append(text_windows(text))
                owners.append(i)
        # A long text fills several of these blocks, many short ones share a block.
        for begin, end in blocks([len(p) for p in parts]):
            windows = np.concatenate(parts[begin:end])
            pooled = np.concatenate([self.pool(windows[at:at + 32]) for at in range(0, len(windows), 32)])
            starts = np.cumsum([0] + [len(p) for p in parts[begin:end - 1]])
            means = np.add.reduceat(self.chances(pooled), starts) / np.array(
                [len(p) for p in parts[begin:end]])[:, None]
            for owner, mean in zip(owners[begin:end], means):
                best = int(mean.argmax())
                results[owner] = (self.languages[best], float(min(mean[best], 1.0)))
        return results


def highest(responses: np.ndarray) -> np.ndarray:
    """``responses.max(axis=1)``, by halves, which is much faster for a few filters."""
    while (places := responses.shape[1]) > 1:
        half = (places + 1) // 2
        responses = np.maximum(responses[:, :half], responses[:, places - half:])
    return responses[:, 0]


def blocks(sizes: list[int], most: int = 4096) -> Iterator[tuple[int, int]]:
    """Cut a list into stretches whose sizes add up to about ``most``."""
    begin = total = 0
    for i, size in enumerate(sizes):
        total += size
        if total >= most:
            yield begin, i + 1
            begin, total = i + 1, 0
    if begin < len(sizes):
        yield begin, len(sizes)


def text_windows(text: str) -> np.ndarray:
    """The UTF-8 bytes of ``text`` in rows of WINDOW; the last row is filled up with zeros."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return np.pad(raw, (0, -len(raw) % WINDOW)).reshape(-1, WINDOW)


def fit_network(texts: list[str], labels: list[str], epochs: int = EPOCHS, seed: int = 3) -> ByteNetwork:
    """Train on the first window of each text with Adam on the softmax cross-entropy."""
    languages = sorted(set(labels))
    net = ByteNetwork.new(languages, seed)
    if len(languages) < 2:
        return net
    windows = np.stack([text_windows(t)[0] for t in texts])
    aims = np.eye(len(languages), dtype=np.float32)[[languages.index(x) for x in labels]]
    parameters = [*net.filters, *net.biases, net.dense, net.dense_bias]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    rng, step = np.random.default_rng(seed), 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // BATCH)):
            x, responses = windows[rows], net.responses(windows[rows])
            at = [r.argmax(axis=1) for r in responses]
            pooled = np.maximum(np.concatenate([r.max(axis=1) + b for r, b in zip(responses, net.biases)], 1), 0)
            error = (net.chances(pooled) - aims[rows]) / len(rows)
            back = np.where(pooled > 0, error @ net.dense.T, 0).astype(np.float32)
            filters, biases = [], []
            for i, weights in enumerate(net.filters):
                part = back[:, i * FILTERS:(i + 1) * FILTERS]
                change = np.zeros_like(weights)
                for j in range(len(weights)):
                    # Only the strongest place of a filter learns.
                    np.add.at(change[j], (np.take_along_axis(x, at[i] + j, 1), np.arange(FILTERS)), part)
                filters.append(change)
                biases.append(part.sum(axis=0))
            step += 1
            for p, g, m, v in zip(parameters, [*filters, *biases, pooled.T @ error, error.sum(axis=0)], first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def train_languages(docs: DataFrame, per_language: int = TRAIN_PER_LANGUAGE) -> ByteNetwork:
    """Learn from the ``lang`` of documents that are not held out.

    One window each of about ``per_language`` documents per language reaches the driver,
    from a place in the text that depends on the document's id. Null languages and texts
    without a letter teach nothing.
    """
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~inputs.held_out())
    begin = F.pmod(F.xxhash64(F.lit("window"), "doc_id"), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1)
    rows = (inputs.sampled(usable.select("doc_id", "lang", "text"), "lang", per_language)
            .select("doc_id", "lang", F.col("text").substr(begin.cast("int") + 1, F.lit(WINDOW)).alias("part"))
            .toPandas().sort_values(["doc_id", "lang", "part"]))
    return fit_network(rows["part"].tolist(), rows["lang"].tolist())


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``.

    Null texts and texts without a letter are ``und`` with score 1. So is every text, with
    score 0, if there was nothing to learn from. With a single known language, every text
    with a letter gets it. Columns of ``docs`` with those names are replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    text_at = [f.name for f in kept].index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = network.predict(batch.column(text_at).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()),
                 pa.array([x for _, x in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    schema = docs.select(*[f.name for f in kept]).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*[f.name for f in kept]).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which language is each document?"""
    docs = inputs.read(spark, data_dir, "documents")
    return identify_languages(docs.select("doc_id", "text"), train_languages(docs)).select(
        "doc_id", inputs.held_out().alias("held_out"), "lang_pred", "score")
