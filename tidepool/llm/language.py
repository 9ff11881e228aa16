"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts of up to three bytes. A byte that a context
has not seen escapes to the next shorter one, with the seen bytes excluded there. The
statistics are frozen after training, so the code length of a text under a language is
an exact sum of table entries, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.samples import fold, labelled_texts
from tidepool.llm.text import LOWER, as_bytes, chunks
from tidepool.session import ship_package
from tidepool.sources.tables import read_table

ORDER = 3
UNKNOWN = "und"


@dataclass
class ContextTrees:
    """``bits[row_of[context], symbol]`` is the code length of a symbol for each language."""

    languages: list[str]
    symbol_of: np.ndarray  # byte to symbol; symbol 0 stands for every byte not seen in training
    row_of: np.ndarray  # the last three symbols to the row of their longest known context
    bits: np.ndarray  # (rows * symbols, languages)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of every text under every language."""
        data, offsets = as_bytes(texts, ORDER)
        symbols, size = self.symbol_of[data], int(self.symbol_of.max()) + 1
        context = np.zeros(len(data), np.int64)
        for k in range(ORDER, 0, -1):
            context[ORDER:] = context[ORDER:] * size + symbols[ORDER - k:len(data) - k]
        start = int(self.symbol_of[10])
        context[:ORDER] = self._first(symbols[:ORDER], start, size)
        each = np.take(self.bits, self.row_of[context] * size + symbols, axis=0)
        return np.add.reduceat(each, offsets[:-1], axis=0, dtype=np.float64) if len(texts) else each

    @staticmethod
    def _first(symbols: np.ndarray, start: int, size: int) -> list[int]:
        past, out = [start] * ORDER, []
        for s in symbols.tolist():
            out.append(sum(p * size ** (ORDER - 1 - i) for i, p in enumerate(past[-ORDER:])))
            past.append(s)
        return out


def _code(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities in contexts with these symbol counts; escapes go to ``shorter``."""
    seen = counts > 0
    total, kinds = counts.sum(-1, keepdims=True), seen.sum(-1, keepdims=True)
    left = np.where(seen, 0, shorter)
    rest = left.sum(-1, keepdims=True)
    escape = np.where(rest > 0, kinds, 0)
    known = counts / np.maximum(total + escape, 1)
    escaped = escape / np.maximum(total + escape, 1) * left / np.where(rest > 0, rest, 1)
    return np.where(total > 0, known + escaped, shorter)


def train(samples: list[tuple[str, str]], least: int = 3) -> ContextTrees:
    """Fits the trees from (text, language) rows. Contexts of three bytes need ``least`` occurrences."""
    languages = sorted({label for _, label in samples})
    by_language = [LOWER[as_bytes(pa.array([t for t, x in samples if x == lang], pa.string()), ORDER)[0]]
                   for lang in languages]
    known = np.unique(np.concatenate([np.array([10], np.uint8), *by_language]))
    raw = np.zeros(256, np.int64)
    raw[known] = np.arange(1, len(known) + 1)
    symbol_of, size = raw[LOWER], len(known) + 1
    grams = []
    for data in by_language:
        s = symbol_of[data]
        grams.append(np.unique(((s[:-3] * size + s[1:-2]) * size + s[2:-1]) * size + s[3:], return_counts=True))
    long = [np.unique(keys // size, return_inverse=True) for keys, _ in grams]
    kept = np.unique(np.concatenate([np.zeros(0, np.int64),
                                     *(c[np.bincount(at, n) >= least] for (c, at), (_, n) in zip(long, grams))]))
    rows = size * size + len(kept)
    row_of = np.tile(np.arange(size * size, dtype=np.int32), size)
    row_of[kept] = size * size + np.arange(len(kept), dtype=np.int32)
    bits = np.zeros((rows * size, len(languages)), np.float32)
    for i, (keys, n) in enumerate(grams):
        pairs = np.bincount(keys % size ** 3, n, size ** 3).reshape(-1, size)
        one = pairs.reshape(size, size, size).sum(0)
        none = _code(one.sum(0), np.full(size, 1 / size))
        two = _code(pairs, np.tile(_code(one, none), (size, 1)))
        at = np.searchsorted(kept, keys // size)
        mine = kept[np.minimum(at, len(kept) - 1)] == keys // size if len(kept) else np.zeros(len(keys), bool)
        triples = np.bincount(at[mine] * size + keys[mine] % size, n[mine], len(kept) * size).reshape(-1, size)
        three = _code(triples, two[kept % size ** 2])
        bits[:, i] = -np.log2(np.concatenate([two, three]).ravel())
    return ContextTrees(languages, symbol_of, row_of, bits)


def add_language(docs: DataFrame, model: ContextTrees | None, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (the share of the best language if all are equally likely at first).

    A null text, a text without a letter, or a model without languages gives ``und`` and
    0. Ties go to the first language in alphabetical order.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = shared.value
        for batch in batches:
            names, scores = [], []
            for texts in chunks(batch):
                readable = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                if trees is None:
                    names += [UNKNOWN] * len(texts)
                    scores.append(np.zeros(len(texts)))
                    continue
                bits = trees.code_lengths(texts)
                best = bits.argmin(1)
                share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                names += [trees.languages[b] if ok else UNKNOWN for b, ok in zip(best, readable)]
                scores.append(np.where(readable, share, 0.0))
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))], ["lang_pred", "score"])

    return (docs.withColumn("_language", predict(text))
            .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")})
            .drop("_language"))


def document_languages(spark: SparkSession, folder: str, per_language: int = 400, max_chars: int = 20_000) -> DataFrame:
    """Predicted language of every document.

    The trees learn from at most ``2 * per_language`` texts of each language, up to
    ``max_chars`` characters each, from three of four folds; ``held_out`` marks the fourth.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    samples = labelled_texts(docs, docs.where(~held_out).select("doc_id", "lang"), per_language, max_chars)
    scored = add_language(docs.select("doc_id", "text", held_out.alias("held_out")), train(samples) if samples else None)
    return scored.select("doc_id", "held_out", "lang_pred", "score")
