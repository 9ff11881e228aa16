"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its score reads the shape of the line and of its two
neighbours, and adjacent labels influence each other. The share of good lines, weighted
by length and taken from the forward-backward marginals, is the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.samples import fold, labelled_texts
from tidepool.llm.text import as_bytes, chunks, return_memory, words
from tidepool.session import ship_package
from tidepool.sources.tables import read_table

_SHAPES = np.zeros(256, np.int64)  # 0: lower case and other letters
_SHAPES[[0x20, *range(0x09, 0x0E)]] = 1
_SHAPES[65:91] = 2
_SHAPES[48:58] = 3
_SHAPES[list(b".,;:'\"()-")] = 4
_SHAPES[list(b"#*$%&|<>")] = 5
_SHAPES[list(b"!?/\\=+@[]{}^_`~")] = 6
SHAPES = 7


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, weight (bytes in words) and text of every line that has a word."""
    end = np.flatnonzero(data == 10)
    start, size, hashes = words(data)
    size = size - start
    line = np.searchsorted(end, start)
    n_words = np.bincount(line, minlength=len(end))
    shapes = np.bincount(np.repeat(np.arange(len(end)), np.diff(end, prepend=-1)) * SHAPES + _SHAPES[data],
                         minlength=len(end) * SHAPES).reshape(-1, SHAPES)
    mark = hashes ^ (line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, place = np.unique(mark, return_index=True)
    fresh = np.bincount(line[place], minlength=len(end))
    weight = np.bincount(line, size, len(end))
    used = n_words > 0
    n, w = n_words[used], weight[used]
    features = np.column_stack([
        np.ones(len(n)), shapes[used][:, 2:] / w[:, None], 1 - fresh[used] / n, np.minimum(w / n, 20) / 10,
        np.log1p(n) / 5, n < 4])
    return features, w, np.searchsorted(offsets, end[used], side="right") - 1


def _neighbours(features: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Appends the features of the previous and the next line of the same text; zeros where there is none."""
    same = (text[1:] == text[:-1])[:, None] if len(text) else np.zeros((0, 1), bool)
    none = np.zeros((min(1, len(text)), features.shape[1]))
    before = np.concatenate([none, features[:-1] * same])
    after = np.concatenate([features[1:] * same, none])
    return np.concatenate([features, before, after], axis=1)


def _logaddexp(scores: np.ndarray) -> np.ndarray:
    top = scores.max(1)
    return top + np.log(np.exp(scores - top[:, None]).sum(1))


def forward_backward(unary: np.ndarray, pair: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of both labels of every line, and the expected label pairs summed over all adjacent lines.

    ``unary`` is (lines, 2), ``pair`` the 2 x 2 transition scores; all texts advance one line at a time.
    """
    size = np.bincount(text) if len(text) else np.zeros(0, np.int64)
    size = size[size > 0]
    first = np.cumsum(size) - size
    order = np.argsort(-size, kind="stable")
    first, size = first[order], size[order]
    ahead, back = unary.copy(), np.zeros_like(unary)
    steps = int(size.max()) if len(size) else 0
    live = np.searchsorted(-size, -np.arange(steps + 1), side="left")  # texts with more than k lines
    for k in range(1, steps):
        at = first[:live[k]] + k
        ahead[at] += np.stack([_logaddexp(ahead[at - 1] + pair[:, y]) for y in (0, 1)], 1)
    for k in range(steps - 1, 0, -1):
        at = first[:live[k]] + k
        back[at - 1] = np.stack([_logaddexp(unary[at] + back[at] + pair[y]) for y in (0, 1)], 1)
    total = _logaddexp(ahead + back) if len(unary) else np.zeros(0)
    marginals = np.exp(ahead + back - total[:, None])
    inner = np.flatnonzero(text[1:] == text[:-1]) + 1
    joint = ahead[inner - 1][:, :, None] + pair + (unary[inner] + back[inner])[:, None, :] - total[inner][:, None, None]
    return marginals, np.exp(joint).sum(0)


@dataclass
class LineField:
    weights: np.ndarray
    pair: np.ndarray

    def quality(self, texts: pa.Array) -> np.ndarray:
        """Length-weighted share of good lines; 0 for a text without words."""
        data, offsets = as_bytes(texts)
        features, weight, text = line_features(data, offsets)
        good = _neighbours(features, text) @ self.weights
        marginals, _ = forward_backward(np.stack([np.zeros_like(good), good], 1), self.pair, text)
        total = np.bincount(text, weight, len(texts))
        return np.clip(np.bincount(text, weight * marginals[:, 1], len(texts)) / np.maximum(total, 1), 0, 1)


def train(samples: list[tuple[str, int]], steps: int = 150, rate: float = 0.1, penalty: float = 1e-4) -> LineField:
    """Fits the field by gradient steps with adaptive sizes; the lines of a text carry its label."""
    data, offsets = as_bytes(pa.array([t for t, _ in samples], pa.string()))
    features, _, text = line_features(data, offsets)
    inputs, label = _neighbours(features, text), np.array([y for _, y in samples])[text]
    spread = np.maximum(inputs.std(0), 0.01)
    spread[0] = 1
    inputs = inputs / spread
    inner = np.flatnonzero(text[1:] == text[:-1]) + 1
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[inner - 1], label[inner]), 1)
    parameters = np.zeros(inputs.shape[1] + 4)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, pair = parameters[:-4], parameters[-4:].reshape(2, 2)
        good = inputs @ weights
        marginals, pairs = forward_backward(np.stack([np.zeros_like(good), good], 1), pair, text)
        slope = np.concatenate([inputs.T @ (marginals[:, 1] - label), (pairs - seen).ravel()]) / max(len(text), 1)
        slope += penalty * parameters
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        parameters = parameters - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return LineField(parameters[:-4] / spread, parameters[-4:].reshape(2, 2))


def add_quality(docs: DataFrame, model: LineField | None, text: str = "text") -> DataFrame:
    """Adds ``score``, the quality of the whole text from 0 to 1.

    A null text or one without words scores 0. Without a model, every other text scores 1.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model or LineField(np.zeros(0), np.zeros((2, 2))))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return_memory()
        for batch in batches:
            parts = [shared.value.quality(part) for part in chunks(batch)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    if model is None:
        return docs.withColumn("score", F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).cast("double"))
    # else Spark would score twice where a filter on the score follows
    return docs.withColumn("score", score.asNondeterministic()(text))


def score_documents(docs: DataFrame, labels: DataFrame, per_label: int = 800, max_chars: int = 10_000) -> DataFrame:
    """Adds ``score`` to ``docs`` from a field that learns from ``labels`` (doc_id, quality).

    It learns from at most ``2 * per_label`` texts of each label, up to ``max_chars``
    characters each, and never from the fold that ``held_out`` marks.
    """
    held_out = fold("doc_id", 4) == 2
    samples = labelled_texts(docs, labels.select("doc_id", "quality").where(~held_out), per_label, max_chars)
    model = train(samples) if {y for _, y in samples} == {0, 1} else None
    del samples
    return_memory()  # Spark's driver lives on
    return add_quality(docs, model)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; ``predicted`` is 1 from a score of 0.7."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_documents(docs, read_table(spark, folder, "labels"))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
