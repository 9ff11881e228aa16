"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Fingerprints with at most four differing bits agree up to one bit in one of three
blocks. So there is a vantage-point tree for each block: a node divides the fingerprints
by their Hamming distance from a vantage point, and those on the boundary, whose partners
may lie beyond it, go to both sides. The upper levels deal the fingerprints out into
shards, which Spark spreads; each shard carries on in the same way down to small leaves,
where whole fingerprints are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidepool.llm.components import components
from tidepool.session import new_work_dir, ship_package
from tidepool.sources.tables import read_table

LEAF = 512


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the word shingles of a text, as a signed integer; 0 without words."""
    found = text.encode().lower().split() if text else []
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    count = max(1, len(found) - words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, count)
    each = np.bincount((hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)).ravel(), minlength=2048)
    ones = each.reshape(8, 256) @ _BITS
    return int(np.packbits((2 * ones > count).ravel(), bitorder="little").view("<i8")[0])


_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def add_fingerprint(docs: DataFrame, words: int, text: str = "text") -> DataFrame:
    """Adds ``bits``, the 64-bit fingerprint of the whole text. A null text, or one without words, has 0."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), words) for t in texts), pa.int64())

    return docs.withColumn("bits", bits(text))


def blocks(distance: int) -> list[tuple[np.uint64, int]]:
    """Masks that divide 64 bits, and how far two fingerprints within ``distance`` differ in one of them at most."""
    count = max(1, (distance + 2) // 2)
    edges = [64 * i // count for i in range(count + 1)]
    return [(np.uint64((1 << b) - (1 << a)), distance // count) for a, b in zip(edges, edges[1:])]


def split(codes: np.ndarray, mask: np.uint64, within: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that divide ``codes`` well; None if none of a few does."""
    best, chosen = 0.9 * len(codes), None
    for at in (0, len(codes) // 2, len(codes) - 1):
        seen = np.cumsum(np.bincount(np.bitwise_count((codes ^ codes[at]) & mask), minlength=65))
        outer = len(codes) - np.concatenate([[0] * (within + 1), seen])[1:66]  # beyond the radius, with the boundary
        larger = np.maximum(seen, outer)
        radius = int(larger.argmin())
        if larger[radius] < best:
            best, chosen = larger[radius], (codes[at], radius)
    return chosen


def sides(codes: np.ndarray, mask: np.uint64, within: int, node: tuple[np.uint64, int]) -> tuple[np.ndarray, np.ndarray]:
    """Which codes a search needs inside the radius, and which beyond it."""
    far = np.bitwise_count((codes ^ node[0]) & mask).astype(np.int64)
    return far <= node[1], far > node[1] - within


def spanning_links(codes: np.ndarray, distance: int) -> Iterator[tuple[np.uint64, np.uint64]]:
    """Links that connect the same codes as all pairs within ``distance`` would: each code is reached once."""
    if len(codes) <= 4 * LEAF:
        near = np.bitwise_count(codes[:, None] ^ codes) <= distance
        codes = codes[near.sum(1) > 1]
    while len(codes):
        reached, codes = [codes[0]], codes[1:]
        while reached and len(codes):
            code = reached.pop()
            near = np.bitwise_count(codes ^ code) <= distance
            if near.any():
                found = codes[near]
                codes = codes[~near]
                yield from zip(repeat(code), found)
                reached.extend(found)


def search(codes: np.ndarray, mask: np.uint64, within: int, distance: int) -> Iterator[tuple[np.uint64, np.uint64]]:
    """Spanning links of one shard, leaf by leaf."""
    waiting = [codes]
    while waiting:
        codes = waiting.pop()
        node = split(codes, mask, within) if len(codes) > LEAF else None
        if node is None:
            yield from spanning_links(codes, distance)
        else:
            waiting += [codes[side] for side in sides(codes, mask, within, node)]


class Shards:
    """Upper levels of a tree: an inner node is [vantage point and radius, inner side, outer side], a leaf a number."""

    def __init__(self, sample: np.ndarray, mask: np.uint64, within: int, depth: int):
        self.mask, self.within, self.count = mask, within, 0
        self.tree = self._grow(sample, depth)

    def _grow(self, codes: np.ndarray, depth: int):
        node = split(codes, self.mask, self.within) if depth and len(codes) > 32 else None
        if node is None:
            self.count += 1
            return self.count - 1
        return [node, *(self._grow(codes[side], depth - 1) for side in sides(codes, self.mask, self.within, node))]

    def deal(self, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        waiting = [(self.tree, codes)]
        while waiting:
            tree, codes = waiting.pop()
            if isinstance(tree, int):
                yield tree, codes
            else:
                waiting += [(t, codes[s]) for t, s in zip(tree[1:], sides(codes, self.mask, self.within, tree[0]))]


def near_links(codes: DataFrame, distance: int, shard_rows: int = 50_000, sample_rows: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``bits`` within ``distance`` of each other.

    At most about ``sample_rows`` fingerprints shape the upper levels of the trees; all
    of them are dealt out and searched.
    """
    ship_package(codes.sparkSession)
    count = codes.count()
    share = min(1.0, sample_rows / max(count, 1))
    sample = codes.where(F.pmod(F.xxhash64("bits"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * sample_rows)
    known = np.sort(np.array([r.bits for r in sample.collect()], np.int64)).view(np.uint64)
    depth = math.ceil(math.log2(max(1, count / shard_rows)))
    trees = [Shards(known, mask, within, depth) for mask, within in blocks(distance)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).to_numpy().view(np.uint64)
            for i, tree in enumerate(trees):
                for shard, own in tree.deal(codes):
                    yield pa.RecordBatch.from_pydict({
                        "tree": pa.array(np.full(len(own), i), pa.int32()), "shard": pa.array(np.full(len(own), shard), pa.int32()),
                        "bits": own.view(np.int64)})

    def link(shard: pa.Table) -> pa.Table:
        tree = trees[shard.column("tree")[0].as_py()]
        own = shard.column("bits").to_numpy().view(np.uint64)
        found = np.array([*search(own, tree.mask, tree.within, distance)], np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return (codes.mapInArrow(deal, "tree int, shard int, bits long")
            .groupBy("tree", "shard").applyInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, bits, component_id) for every row of ``docs`` (doc_id, text, ...).

    Documents link if their fingerprints differ in at most ``distance`` bits, and
    component_id is the smallest doc_id that links lead to, the document's own included.
    Texts without words have fingerprint 0 and link like any other. Null ids stay, but name
    no component.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "simhash") + "/fingerprints"
    add_fingerprint(docs.select("doc_id", "text"), words).select("doc_id", "bits").write.parquet(folder)
    marked = spark.read.parquet(folder)
    codes = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = components(near_links(codes.select("bits"), distance)).withColumnRenamed("node", "bits")
    rooted = codes.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(firsts, "root").select("bits", "component_id")
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
