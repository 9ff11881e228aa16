"""Phrases of two to five words that stand together more often than chance lets expect.

Texts are rewritten once into blocks: lower case, words parted by one space, pieces by one
line break. In every block, prefix polynomials over the hashes of its words give the
fingerprint of any run of words (Rabin and Karp). Blocks send the fingerprints of their
words and word pairs, each with its count and the number of its block, to the tasks that
add them up. Those answer the block with its common fingerprints. Only runs of words whose
pairs are all common can be common themselves, so a block then sends the fingerprints of
those alone, each with a second one from other hashes. A common phrase is spelled out by one
block only, with its count over all. Where the second fingerprints differ, two phrases have
the same first one; then every block spells its own, and they are counted as text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.text import BLANKS, as_bytes, chunks, mix, words
from tidepool.session import brief_shuffles, new_work_dir
from tidepool.sources.tables import read_table

BLOCK_BYTES = 2_000_000
GROUP_ROWS = 1_000_000
_BASE = 0xB5297A4D3F84D5B5
_CODES = np.arange(256, dtype=np.uint8)
_CODES[65:91] += 32
_CODES[list(b".,;:!?\n\v\f\r")] = 10
_CODES[9] = 32


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, lang, n_words, length, data) from (lang, text); the data are compressed."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for lang in batch[0].unique():
            texts = batch[1].filter(pc.equal(batch[0], lang))
            for part in chunks(texts, BLOCK_BYTES):
                data = _CODES[as_bytes(part)[0]]
                for start, stop in _cuts(data):
                    found = words(data[start:stop])[0]
                    if len(found):
                        packed = pa.compress(data[start:stop].tobytes(), "zstd", asbytes=True)
                        yield pa.record_batch({"block": [number], "lang": [lang.as_py()], "n_words": [len(found)], "length": [stop - start],
                                               "data": pa.array([packed], pa.binary())})
                        number += 1


def _cuts(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Parts of about a block's size that end where a piece ends."""
    ends, start = np.flatnonzero(data == 10), 0
    while start < len(data):
        at = np.searchsorted(ends, start + BLOCK_BYTES)
        stop = int(ends[at]) + 1 if at < len(ends) else len(data)
        yield start, stop
        start = stop


class _Runs:
    """The words of a block and the fingerprints of its runs of words."""

    def __init__(self, data: bytes, lang: str, longest: int):
        self.data, codes = data, np.frombuffer(data, np.uint8)
        self.start, self.end, hashes = words(codes)
        piece = np.cumsum(codes == 10)[self.start]
        #: exact numbers of the words, from their texts
        ends = np.r_[0, np.cumsum(self.end - self.start)]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(hashes), [None, pa.py_buffer(ends), pa.py_buffer(codes[~BLANKS[codes]])])
        encoded = texts.dictionary_encode()
        self.words, self.distinct, self.lang = encoded.indices.to_numpy(), encoded.dictionary, lang.encode()
        size = len(hashes)
        up = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE, np.uint64)])
        down = np.cumprod(np.r_[np.uint64(1), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)])
        prefix = np.r_[np.uint64(0), np.cumsum(hashes * up[:size])]
        seed = np.uint64(int.from_bytes(blake2b(self.lang, digest_size=8).digest(), "little"))
        #: places where a run of k words begins, and its fingerprint
        self.places, self.prints = {}, {}
        for k in range(1, longest + 1):
            at = np.flatnonzero(piece[:size - k + 1] == piece[k - 1:]) if size >= k else np.zeros(0, np.int64)
            self.places[k] = at
            self.prints[k] = mix((prefix[at + k] - prefix[at]) * down[at] + np.uint64(k)) ^ seed

    @cached_property
    def _sums(self) -> np.ndarray:
        return np.array([zlib.crc32(word) for word in self.distinct.to_pylist()], np.uint64)[self.words]

    def checks(self, chosen: np.ndarray, k: int) -> np.ndarray:
        """Second fingerprints of the ``chosen`` runs of k words, from other hashes of the words."""
        at = self.places[k][chosen]
        check = np.full(len(at), zlib.crc32(self.lang) + k, np.uint64)
        for j in range(k):
            check = mix(check + self._sums[at + j])
        return check.astype(np.uint32)

    def phrases(self, chosen: np.ndarray, k: int) -> tuple[list[str], np.ndarray]:
        """The different phrases among the ``chosen`` runs of k words, and how often each occurs."""
        at, prints = self.places[k][chosen], self.prints[k][chosen]
        _, first, group = np.unique(prints, return_index=True, return_inverse=True)
        if any((self.words[at + j] != self.words[at[first][group] + j]).any() for j in range(k)):  # one fingerprint, two texts
            _, first, group = np.unique(self.words[at[:, None] + np.arange(k)], axis=0, return_index=True, return_inverse=True)
        spans = zip(self.start[at[first]].tolist(), self.end[at[first] + k - 1].tolist())
        return [b" ".join(self.data[a:b].split()).decode() for a, b in spans], np.bincount(group.ravel(), minlength=len(first))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(len(batch)):
            yield tuple(column[i].as_py() for column in batch.columns)


def _counted(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, counts = np.unique(prints, return_counts=True)
    return found, counts.astype(np.uint32)


def _dealt(block: int, groups: int, prints: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Sorted ``prints`` of a block and their other columns, a row for each of the ``groups`` parts that gets some."""
    part = (prints >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)  # rises with the fingerprint
    edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else np.zeros(1, np.int64)
    return pa.record_batch({
        "part": pa.array(part[edges[:-1]].astype(np.int64)), "block": pa.array([block] * (len(edges) - 1), pa.int64())} | {
        name: pa.array([column[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()) for name, column in {"prints": prints, **columns}.items()})


def _send(groups: int):
    """(part, block, prints, counts) of the words and pairs of each block, dealt to ``groups`` parts by fingerprint."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, lang, length, data in _rows(batches):
            runs = _Runs(pa.decompress(data, length, "zstd", asbytes=True), lang, 2)
            prints, counts = _counted(np.concatenate([runs.prints[1], runs.prints[2]]))
            yield _dealt(block, groups, prints, counts=counts)
    return send


def _common(least: int):
    """(block, prints): the fingerprints of one part that count ``least`` or more over all blocks, for each block that has them."""
    def answer(rows: pa.Table) -> pa.Table:
        blocks = rows["block"].to_pylist()
        prints = [np.frombuffer(p, np.uint64) for p in rows["prints"].to_pylist()]
        every = np.concatenate(prints)
        order = np.argsort(every, kind="stable")
        every, counts = every[order], np.concatenate([np.frombuffer(c, np.uint32) for c in rows["counts"].to_pylist()])[order]
        first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])
        common = every[first][np.add.reduceat(counts.astype(np.int64), first) >= least]
        found = [p[np.isin(p, common, assume_unique=True)].tobytes() for p in prints]
        return pa.table({"block": pa.array(blocks, pa.int64()), "prints": pa.array(found, pa.binary())})
    return answer


def _offer(groups: int, longest: int):
    """(part, block, prints, counts, checks) of the runs of a block whose words and pairs are all common."""
    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, lang, length, data, answers in _rows(batches):
            runs = _Runs(pa.decompress(data, length, "zstd", asbytes=True), lang, longest)
            common = np.frombuffer(b"".join(answers), np.uint64)
            pairs = np.zeros(len(runs.start) + 1, np.int64)  # becomes the number of common pairs before each word
            pairs[runs.places[2] + 1] = np.isin(runs.prints[2], common)
            pairs = np.cumsum(pairs)
            prints, checks = [], []
            for k in range(1, longest + 1):
                at = runs.places[k]
                chosen = np.isin(runs.prints[1], common) if k == 1 else pairs[at + k - 1] - pairs[at] == k - 1
                prints.append(runs.prints[k][chosen])
                checks.append(runs.checks(chosen, k))
            prints, checks = np.concatenate(prints), np.concatenate(checks)
            order = np.argsort(prints)
            prints, checks = prints[order], checks[order]
            first = np.flatnonzero(np.r_[True, (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])][:len(prints)])
            yield _dealt(block, groups, prints[first], counts=np.diff(first, append=len(prints)).astype(np.uint32), checks=checks[first])
    return offer


def _assign(least: int):
    """(block, own): the common fingerprints of one part that a block has to spell, each followed by its count over all blocks.

    The count is 0 if the fingerprint stands for several phrases. Then all blocks that have it spell and count them.
    """
    def assign(rows: pa.Table) -> pa.Table:
        prints = [np.frombuffer(p, np.uint64) for p in rows["prints"].to_pylist()]
        every, edges = np.concatenate(prints), np.cumsum([0, *map(len, prints)])
        counts, checks = (np.concatenate([np.frombuffer(c, np.uint32) for c in rows[name].to_pylist()]) for name in ("counts", "checks"))
        order = np.argsort(every, kind="stable")
        first = np.flatnonzero(np.r_[True, every[order][1:] != every[order][:-1]])
        size = np.diff(first, append=len(order))
        total = np.add.reduceat(counts[order].astype(np.uint64), first)
        several = np.minimum.reduceat(checks[order], first) != np.maximum.reduceat(checks[order], first)
        sole = (total >= least) & ~several
        totals, own = np.zeros(len(every), np.uint64), np.zeros(len(every), bool)
        one = order[first + (every[order[first]] % size.astype(np.uint64)).astype(np.int64)][sole]  # blocks share the work
        totals[one], own[one] = total[sole], True
        own[order[np.repeat((total >= least) & several, size)]] = True
        found = [np.stack([every[a:b][own[a:b]], totals[a:b][own[a:b]]], axis=1).tobytes() for a, b in zip(edges, edges[1:])]
        return pa.table({"block": rows["block"].combine_chunks().cast(pa.int64()), "own": pa.array(found, pa.binary())})
    return assign


def _spell(longest: int):
    """(lang, size, phrase, n) for the fingerprints that a block has to spell."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, length, data, answers in _rows(batches):
            runs = _Runs(pa.decompress(data, length, "zstd", asbytes=True), lang, longest)
            own = np.frombuffer(b"".join(answers), np.uint64).reshape(-1, 2)
            own = own[np.argsort(own[:, 0], kind="stable")]
            for k in range(1, longest + 1):
                at = np.minimum(np.searchsorted(own[:, 0], runs.prints[k]), len(own) - 1)
                mine, total = own[at, 0] == runs.prints[k], own[at, 1]
                _, first = np.unique(runs.prints[k][mine & (total > 0)], return_index=True)  # in the order of phrases()
                phrases, _ = runs.phrases(mine & (total > 0), k)
                several, counts = runs.phrases(mine & (total == 0), k)
                n = np.concatenate([total[mine & (total > 0)][first].astype(np.int64), counts])
                phrases += several
                yield pa.record_batch({"lang": pa.array([lang] * len(phrases), pa.string()), "size": pa.array([k] * len(phrases), pa.int32()),
                                       "phrase": pa.array(phrases, pa.string()), "n": pa.array(n, pa.int64())})
    return spell


def common_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """All runs of up to ``longest`` words that occur ``least`` times or more in one language, and the number of words of each language.

    ``docs`` has text (null: empty) and lang (null: ``und``). Returns (lang, size, phrase, n)
    with the words of a phrase parted by one space, and (lang, words).
    """
    path = new_work_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")), "text").where("text <> ''")
    texts.mapInArrow(_blocks, "block long, lang string, n_words long, length long, data binary").write.parquet(f"{path}/blocks")
    blocks = docs.sparkSession.read.parquet(f"{path}/blocks")
    totals = blocks.groupBy("lang").agg(F.sum("n_words").alias("words"))
    groups = max(8, (blocks.agg(F.sum("n_words")).first()[0] or 0) // GROUP_ROWS)
    sent = blocks.select("block", "lang", "length", "data").mapInArrow(_send(groups), "part long, block long, prints binary, counts binary")
    answers = sent.groupBy("part").applyInArrow(_common(least), "block long, prints binary").where("length(prints) > 0")
    with brief_shuffles(docs.sparkSession):
        answers.groupBy("block").agg(F.collect_list("prints").alias("prints")).write.parquet(f"{path}/common")  # at most the words and pairs of a block
        offered = (blocks.join(docs.sparkSession.read.parquet(f"{path}/common"), "block").select("block", "lang", "length", "data", "prints")
                   .mapInArrow(_offer(groups, longest), "part long, block long, prints binary, counts binary, checks binary"))
        own = offered.groupBy("part").applyInArrow(_assign(least), "block long, own binary").where("length(own) > 0")
        own.groupBy("block").agg(F.collect_list("own").alias("own")).write.parquet(f"{path}/own")
        spelled = (blocks.join(docs.sparkSession.read.parquet(f"{path}/own"), "block").select("lang", "length", "data", "own")
                   .mapInArrow(_spell(longest), "lang string, size int, phrase string, n long"))
        counts = spelled.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        counts.write.parquet(f"{path}/counts")
    return docs.sparkSession.read.parquet(f"{path}/counts"), totals


def collocations(counts: DataFrame, totals: DataFrame, top: int = 2000, share: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by how much oftener they occur than their parts let expect.

    A phrase is cut in two at every place. With a, l and r occurrences of the phrase and its
    parts among n words, a cut scores 1000 * a * n / (l * r), rounded down; the lowest score
    counts, of equal ones the first. A phrase goes if a longer one around it occurs at least
    ``share`` percent as often. Ties in rank fall to the commoner phrase, then to the first by
    its bytes. No text gives no rows.
    """
    parts = F.split("phrase", " ")
    long = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), parts.alias("parts"))
    cuts = long.select("lang", "phrase", "a", "parts", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.expr("array_join(slice(parts, 1, cut), ' ')").alias("left"),
                       F.expr("array_join(slice(parts, cut + 1, size(parts)), ' ')").alias("right"))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .join(totals, "lang").withColumn("score", F.expr(
                  "(cast(1000 * a AS decimal(18, 0)) * cast(words AS decimal(18, 0))) div (cast(l AS decimal(18, 0)) * cast(r AS decimal(18, 0)))")))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r", F.col("words").alias("n"))).alias("best"))
    inner = F.expr("flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(parts, i, k), ' '))))")
    around = (long.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    kept = lowest.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < share * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "best.l", "best.r", "best.n", "best.score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language in the documents."""
    return collocations(*common_phrases(read_table(spark, folder, "documents")))
