"""Spelling variants: words that differ by one letter, tied to the much commoner spelling.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
The shorter word (either, if equally long) gives chunks: it is cut into halves, and one
edit leaves one half whole. Halves are common to many words, so the damaged half is cut
once more, and again one part of it stays whole. A key is therefore a word without one of
its four parts. The other word gives its letters at every place where these chunks can
stand after one edit: where they were, or one further. Words that share a key are compared.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from operator import itemgetter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root
from tidepool.sources.tables import read_table


def count_words(docs: DataFrame, least: int = 6, one_in: int | None = None) -> DataFrame:
    """(word, n) for all runs of at least ``least`` Latin letters in ``text``, with A to Z in lower case.

    With ``one_in``, a run loses a letter where the checksum of ``doc_id`` and the run is divisible by it:
    misspellings at known places, to measure how well they are found. A null text gives
    nothing, a null doc_id counts as an empty one.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{least},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for doc_id, text in ((i, t) for batch in batches for i, t in zip(batch[0].to_pylist(), batch[1])):
            words = map(itemgetter(0), run.finditer((text.as_py() or "").encode().lower().decode()))  # bytes only lower A to Z
            found.update(words if one_in is None else _misspelt(words, f"{doc_id}:".encode(), one_in))
            if len(found) > 500_000:
                yield _rows(found)
                found = Counter()
        yield _rows(found)

    parts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text").mapInArrow(count, "word string, n long")
    return parts.where(F.length("word") >= least).groupBy("word").agg(F.sum("n").alias("n"))


def _misspelt(words: Iterable[str], document: bytes, one_in: int) -> Iterator[str]:
    start = crc32(document)
    for word in words:
        total = crc32(word.encode(), start)
        if total % one_in == 0:
            at = total % len(word)
            word = word[:at] + word[at + 1:]
        yield word


def _rows(counts: dict[str, int]) -> pa.RecordBatch:
    return pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})


def _keys(length: Column, longer: int) -> Column:
    """Keys of ``word`` as a partner of words with ``length`` letters, ``longer`` fewer than it has itself."""
    half = F.floor(length / 2).cast("int")
    cuts = [F.lit(0), F.floor(half / 2).cast("int"), half, half + F.floor((length - half) / 2).cast("int"), length]
    return F.array(*[F.xxhash64(length, F.lit(part), F.substring("word", F.lit(1), start), F.substring("word", end + 1 + longer, length))
                     for part, (start, end) in enumerate(zip(cuts, cuts[1:]))])


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all pairs of near words in ``counts`` (word, n; each word once), both ways round."""
    length = F.length("word")
    chunks = counts.select(F.explode(_keys(length, 0)).alias("key"), "word", "n")
    places = F.concat(_keys(length, 0), _keys(length - 1, 1))
    grams = counts.select(F.explode(places).alias("key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    once = (F.length("word") < F.length("near")) | (F.col("word") < F.col("near"))
    pairs = chunks.join(grams, "key").where(once & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n").distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def with_roots(forms: DataFrame, factor: int) -> DataFrame:
    """(word, root): where the forms of ``forms`` (word, form, form_n; no null form) lead in the end.

    A form is at least ``factor`` times as common as its word, so the largest count bounds
    the length of a path. Every pass doubles the steps taken.
    """
    top = forms.agg(F.max("form_n")).first()[0]
    steps, taken = (math.ceil(math.log(top, factor)) if top else 0), 1
    roots = forms.select("word", F.col("form").alias("root"))
    while taken < steps:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
        taken *= 2
    return roots


def spelling_variants(counts: DataFrame, least_count: int = 5, factor: int = 5) -> DataFrame:
    """Groups the words of ``counts`` (word, n; each word once) that occur at least ``least_count`` times.

    Returns word, n, n_near (number of near words), form, form_n and root. The form is the
    commonest near word (of equally common ones the first in code-point order) if it occurs
    at least ``factor`` times as often as the word; otherwise null, as is form_n. The root is
    where the forms lead, or the word itself. An empty table gives no rows.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.select("word", "n").where(F.col("word").isNotNull() & (F.col("n") >= least_count)).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = counts.join(near, "word", "left")
    is_form = -F.col("best.less") >= factor * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
                         F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = with_roots(found.where("form IS NOT NULL"), factor)
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Variants among all words of the documents, one run in 199 misspelt on purpose."""
    counts = count_words(read_table(spark, folder, "documents"), one_in=199)
    return spelling_variants(counts).select("word", "form", "root", "n", "n_near", "form_n")
