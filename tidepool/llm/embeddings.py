"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by its nearest reference points (pivots) in order. Inverted lists
hold the vectors near each pivot, two vectors are compared if they share enough pivots,
and the exact cosine decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import components
from tidepool.session import new_work_dir, ship_package
from tidepool.sources.tables import read_table


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def _apart(candidates: np.ndarray, most: int, cosine: float = 0.9) -> np.ndarray:
    """The first ``most`` candidates that are not close to one chosen before.

    So a large group of near copies gets one pivot. With many, noise alone would order them
    for its members, which then would share few.
    """
    unit, chosen = _unit(candidates), []
    closest = np.full(len(unit), -1.0)
    for i in range(len(unit)):
        if len(chosen) < most and closest[i] < cosine:
            chosen.append(i)
            closest = np.maximum(closest, unit @ unit[i])
    return candidates[chosen]


def pivot_lists(vectors: DataFrame, pivots: int = 128, prefix: int = 8) -> DataFrame:
    """A row (pivot, near) for each of the ``prefix`` nearest pivots of every vector.

    ``near`` has all of them. Each vector length has pivots of its own, at most ``pivots``
    vectors that lie apart, out of eight times as many chosen by a hash.
    """
    sizes = [r[0] for r in vectors.select("size").distinct().collect()]
    points = {}
    for size in sizes:
        rows = vectors.where(F.col("size") == size).select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(8 * pivots)
        points[size] = _apart(np.array([r.embedding for r in rows.collect()], np.float64).reshape(-1, size), pivots)

    @F.arrow_udf("array<int>")
    def nearest(batch: pa.Array) -> pa.Array:
        sizes, near = batch.value_lengths().to_numpy(), [None] * len(batch)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            known = points.get(int(size), np.zeros((0, int(size))))
            if len(known):
                closeness = _unit(_matrix(batch.take(pa.array(at)))) @ _unit(known).T
                for i, order in zip(at, np.argsort(-closeness, axis=1, kind="stable")[:, :prefix]):
                    near[i] = order
            else:
                for i in at:
                    near[i] = [0]
        return pa.array(near, pa.list_(pa.int32()))

    return vectors.withColumn("near", nearest("embedding")).withColumn("pivot", F.explode("near"))


def similar_vectors(vectors: DataFrame, cosine: float = 0.98, shared: int = 2, block_rows: int = 2000) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors link if their labels are equal and not null and their cosine, in double
    precision, is at least ``cosine``. A vector that is null, empty or zero, or holds null
    or non-finite values, has no links. Equal vectors are compared as one. Long lists are
    cut into blocks of ``block_rows``, and every pair of blocks is a group of its own.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.select("vec_id", "embedding", "label")
    sound = F.expr("label IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x <> 0) AND "
                   "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    usable = F.coalesce(sound, F.lit(False))
    folder = new_work_dir(spark, "vectors")
    (vectors.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
     .withColumn("size", F.size("embedding")).write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")
    least = shared

    def link(group: pa.Table) -> pa.Table:
        ids, copies, block = (group.column(c).to_numpy() for c in ("first", "copies", "block"))
        low, high, pivot = (group.column(c)[0].as_py() for c in ("low", "high", "pivot"))
        near = _matrix(group.column("near")).astype(np.int64)
        held = np.zeros((len(ids), near.max() + 1), np.float32)
        np.put_along_axis(held, near, 1, 1)
        enough = held @ held.T >= min(least, near.shape[1])
        earlier = held[:, :pivot] @ held[:, :pivot].T > 0  # an earlier list has this pair
        unit = _unit(_matrix(group.column("embedding")))
        linked = enough & (unit @ unit.T >= cosine)
        if low != high:
            linked &= block[:, None] != block
        np.fill_diagonal(linked, False)
        counts = (linked & ~earlier) @ copies
        root = np.arange(len(ids))
        while True:
            lower = np.minimum(root, np.where(linked, root, len(ids)).min(1, initial=len(ids)))
            if (lower == root).all():
                break
            root = lower
        some = np.flatnonzero((counts > 0) | (root != np.arange(len(ids))))
        return pa.table({"first": ids[some], "links": counts[some].astype(np.int64), "other": ids[root[some]]})

    lists = pivot_lists(classes)
    sizes = lists.groupBy("label", "size", "pivot").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    dealt = (lists.join(sizes, ["label", "size", "pivot"])
             .withColumn("block", F.pmod(F.xxhash64("first"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    (dealt.select("label", "size", "pivot", "low", "high", "first", "copies", "block", "near", "embedding")
     .groupBy("label", "size", "pivot", "low", "high").applyInArrow(link, "first long, links long, other long")
     .write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")
    roots = components(links.select(F.col("first").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "first")
    counted = links.groupBy("first").agg(F.sum("links").alias("links"))
    known = (classes.join(counted, "first", "left").join(roots, "first", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "first").alias("component_id")))
    joined = vectors.where(usable).join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.union(alone)


def vector_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and verdict of every vector; the first of each group is kept."""
    found = similar_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
