"""Bounded samples of labelled texts for fitting models, and the folds that stay out of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """Stable fold number of a document from its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int) -> list[tuple]:
    """(text, label) rows for about ``per_label`` documents of every label, in a stable order.

    ``docs`` has doc_id and text, ``labels`` doc_id and one more column. A hash of doc_id
    chooses at most ``2 * per_label`` ids of a label, whose texts are then looked up; null
    texts and labels and texts over ``max_chars`` are left out. So the driver holds a
    bounded number of bounded texts.
    """
    labels = labels.toDF("doc_id", "label").where("doc_id IS NOT NULL AND label IS NOT NULL")
    counts = labels.groupBy("label").count().collect()
    if not counts:
        return []

    def some(value, count: int) -> DataFrame:
        chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, per_label / count) * (1 << 30))
        return labels.where((F.col("label") == F.lit(value)) & chosen).limit(2 * per_label)

    ids = reduce(DataFrame.union, [some(*row) for row in sorted((r[0], r[1]) for r in counts)])
    short = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    rows = short.join(F.broadcast(ids), "doc_id").collect()
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: (r.doc_id, r.label, r.text))]
