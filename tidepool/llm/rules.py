"""Quality rules for whole documents: surface counts and a likelihood ratio of hashed n-grams.

The ratio compares how likely a trusted corpus and the raw corpus are to produce the
n-grams of a document. It is divided by the number of n-grams, and every document is
judged by the same threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.samples import fold
from tidepool.session import new_work_dir
from tidepool.sources.tables import read_table

_JUDGED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "ratio", "kept")


def _with_words(docs: DataFrame, text: str) -> DataFrame:
    """Adds the words of a text, their hashes, and the hashes of neighbouring pairs (the last word has none after it)."""
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return (docs.withColumn("_words", words).withColumn("_hashes", F.expr("transform(_words, w -> xxhash64(w))"))
            .withColumn("_pairs", F.expr("transform(_hashes, (h, i) -> xxhash64(h, get(_hashes, i + 1)))")))


def add_surface_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to texts with ``_words``.

    All are 0 for a null text. A repeated word lies in a five-word window that the text has
    more than once; windows are compared by 64-bit hashes.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumns({
        "_lines": F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "_windows": F.expr("transform(slice(_pairs, 1, greatest(size(_pairs) - 4, 0)), "
                           "(p, i) -> xxhash64(p, _pairs[i + 2], _hashes[i + 4]))")})
    docs = docs.withColumns({
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        # where equal windows are neighbours in order, the words that their places cover
        "_placed": F.expr("CASE WHEN size(array_distinct(_windows)) < size(_windows) "
                          "THEN sort_array(transform(_windows, (h, i) -> struct(h, i))) END")})
    docs = docs.withColumn("_starts", F.expr(
        "sort_array(transform(filter(_placed, (p, k) -> p.h = get(_placed, k - 1).h OR p.h = get(_placed, k + 1).h), p -> p.i))"))
    repeated = F.expr("aggregate(transform(_starts, (s, k) -> least(5, coalesce(get(_starts, k + 1) - s, 5))), 0L, (a, n) -> a + n)")
    return docs.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0))).drop("_lines", "_windows", "_placed", "_starts")


def bucket_counts(docs: DataFrame, buckets: int, text: str = "text") -> dict[int, int]:
    """How many words and word pairs of all texts fall into each bucket."""
    hashes = _with_words(docs.select(text), text).select(F.explode(F.concat("_hashes", "_pairs")).alias("hash"))
    return dict(hashes.groupBy(F.pmod("hash", F.lit(buckets)).cast("int")).count().collect())  # a row for each bucket at most


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = 1 << 16, prior: float = 5.0, text: str = "text") -> list[float]:
    """Log of trusted over raw probability for every bucket, from the n-grams of all documents.

    ``trusted`` holds the trusted documents among ``docs``, any number of them. ``prior`` n-grams are added to the
    count of a bucket and to what the raw corpus lets expect, so the ratio of a bucket with little evidence stays near 1.
    """
    raw, good = bucket_counts(docs, buckets, text), bucket_counts(trusted, buckets, text)
    all_raw, all_good = sum(raw.values()), sum(good.values())
    return [round(math.log((good.get(i, 0) + prior) / (raw.get(i, 0) * all_good / all_raw + prior)), 3) if good else 0.0 for i in range(buckets)]


def judge(docs: DataFrame, ratios: list[float], least: float = -0.3, text: str = "text") -> DataFrame:
    """Adds the surface counts, base_failed, ratio and kept.

    A document fails the base rules with under ten words, or with over a fifth of its words
    repeated. It is kept if it passes them and its mean log ratio is at least ``least``. A
    null or empty text fails.
    """
    docs = add_surface_counts(_with_words(docs, text), text)
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<float>")

    def total(hashes: str) -> Column:
        return F.aggregate(hashes, F.lit(0.0), lambda so_far, h: so_far + F.get(table, F.pmod(h, F.lit(len(ratios))).cast("int")))

    docs = docs.withColumns({
        "base_failed": F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"),
        "ratio": (total("_hashes") + total("_pairs")) / F.greatest(2 * F.col("n_words"), F.lit(1))})
    docs = docs.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least)).drop("_words", "_hashes", "_pairs")
    # a filter on these columns stops at the generator, and so does not repeat all the work in its condition
    judged = [c for c in docs.columns if c in _JUDGED]
    docs = docs.withColumn("_judged", F.explode(F.array(F.struct(*judged))))
    return docs.withColumns({c: F.col("_judged")[c] for c in judged}).drop("_judged")


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled good, without the fold held out for tests: nine tenths to be counted, the others to set the threshold."""
    good = labels.where(F.col("quality") == 1).where(fold("doc_id", 4) != 2).select("doc_id").distinct()
    return good.withColumn("counted", F.pmod(F.xxhash64("doc_id"), F.lit(10)) > 0)


def least_ratio(unseen: DataFrame, ratios: list[float], below: float = 0.05) -> float | None:
    """A threshold just below the lowest percentile of trusted documents that the counts did not use; None without any.

    Ratios are taken in steps of a thousandth, so their number is bounded.
    """
    lowest = judge(unseen, ratios).where("NOT base_failed").select(F.percentile(F.round("ratio", 3), F.lit(0.01))).first()[0]
    return None if lowest is None else min(lowest, 0.0) - below


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judges ``docs`` by the rules, with documents that ``labels`` calls good as the trusted corpus.

    The trusted texts are looked up once, by the same kind of join at every size, and stored.
    """
    path = new_work_dir(docs.sparkSession, "trusted") + "/texts"
    docs.select("doc_id", "text").join(trusted_ids(labels).hint("merge"), "doc_id").select("doc_id", "text", "counted").write.parquet(path)
    trusted = docs.sparkSession.read.parquet(path)
    ratios = log_ratios(docs, trusted.where("counted"))
    least = least_ratio(trusted.where("NOT counted").drop("counted"), ratios)
    return judge(docs, ratios) if least is None else judge(docs, ratios, least)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Surface counts and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge_documents(docs, read_table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")
