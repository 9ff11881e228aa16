"""Toxicity scores from subword embeddings.

A window of words (one word, unless set wider) is the average of the embeddings of its character n-grams, and a
linear softmax reads that average. Embeddings and softmax are trained jointly, so an
unseen misspelling shares n-grams with words seen in training. A text is as toxic as
its few worst windows on average. So a short insult in a long text counts, and so do
several words that are only suspicious together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.samples import fold, labelled_texts
from tidepool.llm.text import BLANKS, LOWER, as_bytes, chunks
from tidepool.session import ship_package
from tidepool.sources.tables import read_table

GRAMS = (3, 4, 5, 6)
BUCKET_BITS = 18
WINDOW = 1
#: Windows that decide on a text.
WORST = 3

_SPACED = np.where(BLANKS, 32, LOWER).astype(np.uint32)


def _grams(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, the bucket of the n-gram at every byte, and whether it lies in one word.

    A blank may stand first or last, where it marks the edge of the word.
    """
    letters = np.concatenate([_SPACED[data], np.full(max(GRAMS), 32, np.uint32)])
    blank, size = letters == 32, len(data)
    h, inner = np.zeros(size, np.uint32), np.zeros(size, bool)
    for n in range(1, max(GRAMS) + 1):
        h = (h ^ letters[n - 1:n - 1 + size]) * np.uint32(0x01000193)
        if n > 2:
            inner = inner | blank[n - 2:n - 2 + size]
        if n in GRAMS:
            mixed = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            yield (mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int64), ~inner


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every window of ``WINDOW`` words, and the text it belongs to."""
    blank = BLANKS[data]
    first = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]])) if len(data) else np.zeros(0, np.int64)
    text = np.searchsorted(offsets, first, side="right") - 1
    rank = np.arange(len(first)) - np.searchsorted(text, text)
    return first[rank % WINDOW == 0], text[rank % WINDOW == 0]


@dataclass
class SubwordModel:
    """The softmax's margin for every n-gram bucket: the embedding times the difference of the class weights."""

    margin: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def worst(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean of the ``WORST`` largest window margins of every text; minus infinity where it has no word."""
        total, count = np.zeros(len(data) + 1), np.zeros(len(data) + 1, np.int64)
        each, some = np.zeros(len(data), np.float32), np.zeros(len(data), np.int8)
        for bucket, whole in _grams(data):
            each += np.where(whole, self.margin[bucket], np.float32(0))
            some += whole
        np.cumsum(each, out=total[1:])
        np.cumsum(some, out=count[1:])
        start, text = _windows(data, offsets)
        worst = np.full(len(offsets) - 1, -np.inf)
        if len(start):
            end = np.append(start[1:], len(data))
            end = np.minimum(end, offsets[text + 1])
            value = (total[end] - total[start]) / np.maximum(count[end] - count[start], 1) + self.bias
            order = np.lexsort((-value, text))
            order = order[np.arange(len(text)) - np.searchsorted(text, text) < WORST]
            sums, sizes = (np.bincount(text[order], w, len(worst)) for w in (value[order], None))
            worst[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0]
        return worst

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * worst + self.shift, -50, 50)))


class _Bags:
    """N-gram buckets of the training windows, laid end to end."""

    def __init__(self, texts: list[str]):
        data, offsets = as_bytes(pa.array(texts, pa.string()))
        start, self.text = _windows(data, offsets)
        owner = np.searchsorted(start, np.arange(len(data)), side="right") - 1
        ids, at = [], []
        for bucket, whole in _grams(data):
            whole = whole & (owner >= 0)
            ids.append(bucket[whole])
            at.append(owner[whole])
        at, ids = np.concatenate(at), np.concatenate(ids)
        order = np.argsort(at, kind="stable")
        self.ids, self.start = ids[order], np.searchsorted(at[order], np.arange(len(start) + 1))

    def take(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of the windows from ``first`` up to ``last`` of every row, and their rows."""
        size = self.start[last] - self.start[first]
        row = np.repeat(np.arange(len(first)), size)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        return self.ids[np.repeat(self.start[first], size) + inside], row


def train(samples: list[tuple[str, int]], width: int = 8, epochs: int = 8, whole_epochs: int = 4,
          batch: int = 128, rate: float = 0.5, seed: int = 1, odds: float = 1.0) -> SubwordModel:
    """Fits embeddings and softmax by adaptive gradient steps on windows.

    Only texts carry labels. The first epochs average whole texts. In the others every
    text teaches through its ``WORST`` worst windows so far, clean ones also through a random one.
    ``odds`` is how many toxic texts there are for a clean one where the model is used.
    """
    rng = np.random.default_rng(seed)
    bags = _Bags([t for t, _ in samples])
    label = np.array([y for _, y in samples])
    embedding = rng.normal(0, 0.1, (1 << BUCKET_BITS, width)).astype(np.float32)
    weight, bias = rng.normal(0, 0.5, (width, 2)).astype(np.float32), np.zeros(2, np.float32)
    past, past_weight = np.full(1 << BUCKET_BITS, 1e-8, np.float32), np.full((width, 2), 1e-8, np.float32)
    per_text = np.bincount(bags.text, minlength=len(label))
    begin = np.cumsum(per_text) - per_text
    texts = np.flatnonzero(per_text)
    for epoch in range(epochs):
        first, last = begin[texts], begin[texts] + per_text[texts]
        if epoch >= whole_epochs:
            margin = embedding @ (weight[:, 1] - weight[:, 0])
            size = np.maximum(np.diff(bags.start), 1)
            sums = np.concatenate([[0], np.cumsum(margin[bags.ids], dtype=np.float64)])
            value = (sums[bags.start[1:]] - sums[bags.start[:-1]]) / size
            order = np.lexsort((value, bags.text))
            worst = np.concatenate([order[last[per_text[texts] > k] - 1 - k] for k in range(WORST)])
            chance = first + (rng.random(len(texts)) * per_text[texts]).astype(np.int64)
            first = np.concatenate([worst, chance[label[texts] == 0]])
            last = first + 1
        order = rng.permutation(len(first))
        first, last = first[order], last[order]
        for at in range(0, len(first), batch):
            which = first[at:at + batch]
            ids, row = bags.take(which, last[at:at + batch])
            if not len(ids):
                continue
            size = np.maximum(np.bincount(row, minlength=len(which)), 1).astype(np.float32)[:, None]
            vectors = embedding[ids]
            edges = np.searchsorted(row, np.arange(len(which)))
            mean = np.where(size > 0, np.add.reduceat(np.concatenate([vectors, np.zeros((1, width), np.float32)]), edges), 0) / size
            score = mean @ weight + bias
            chances = np.exp(score - score.max(1, keepdims=True))
            error = chances / chances.sum(1, keepdims=True)
            error[np.arange(len(which)), label[bags.text[which]]] -= 1
            back = (error @ weight.T / size)[row]
            distinct, place = np.unique(ids, return_inverse=True)
            step = np.stack([np.bincount(place, back[:, k]) for k in range(width)], 1).astype(np.float32)
            past[distinct] += (step ** 2).mean(1)
            embedding[distinct] -= rate * 0.2 * step / np.sqrt(past[distinct])[:, None]
            slope = mean.T @ error
            past_weight += slope ** 2
            weight -= rate * 0.2 * slope / np.sqrt(past_weight)
            bias -= rate * error.mean(0)
    model = SubwordModel((embedding @ (weight[:, 1] - weight[:, 0])).astype(np.float32), float(bias[1] - bias[0]))
    model = _calibrate(model, samples, label)
    model.shift += float(np.log(odds))
    return model


def _calibrate(model: SubwordModel, samples: list[tuple[str, int]], label: np.ndarray) -> SubwordModel:
    """Turns the worst margin of a text into a probability by logistic regression with balanced classes."""
    worst = np.concatenate([model.worst(*as_bytes(part)) for part in chunks(pa.array([t for t, _ in samples], pa.string()))])
    x, y = worst[np.isfinite(worst)], label[np.isfinite(worst)]
    if len(set(y.tolist())) < 2:
        return model
    share = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())
    centre, spread = x.mean(), max(x.std(), 1e-9)
    features, w = np.stack([(x - centre) / spread, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -50, 50)))
        slope = features.T @ (share * (p - y)) + 1e-3 * w
        w -= np.linalg.solve((features * (share * p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(2), slope)
    model.scale, model.shift = float(w[0] / spread), float(w[1] - w[0] * centre / spread)
    return model


def add_toxicity(docs: DataFrame, model: SubwordModel | None, text: str = "text") -> DataFrame:
    """Adds ``score``, the probability from 0 to 1 that the whole text is toxic.

    A null text, a text without words, and every text under no model score 0.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = [np.zeros(0)]
            for part in chunks(batch):
                worst = shared.value.worst(*as_bytes(part)) if shared.value else np.full(len(part), -np.inf)
                out.append(np.where(np.isfinite(worst), shared.value.probability(worst) if shared.value else 0, 0.0))
            yield pa.array(np.concatenate(out))

    return docs.withColumn("score", score(text))


def document_toxicity(spark: SparkSession, folder: str, per_label: int = 900, max_chars: int = 4_000) -> DataFrame:
    """Toxicity of every document; ``predicted`` is 1 from a score of 0.7.

    The model learns from at most ``2 * per_label`` texts of each label, up to
    ``max_chars`` characters each, from two of three folds; ``held_out`` marks the third.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    samples = labelled_texts(docs, labels, per_label, max_chars)
    counts = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    model = train(samples, odds=counts[1] / counts[0]) if {y for _, y in samples} == {0, 1} else None
    scored = add_toxicity(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
