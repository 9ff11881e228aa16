"""Packing documents into training sequences of a fixed number of tokens.

Every task reads its documents once and keeps a fixed number of open windows. The rest
of a document that fills no sequence alone goes where it leaves the least room. If no
window has room for it, it tops up the fullest one, which is then complete, and goes on
in a new one. The windows left open at the end of all tasks are merged into full ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.text import returning_memory
from tidepool.llm.tokens import BytePairs, tokenizer_file, word_encoder
from tidepool.session import new_work_dir, ship_package
from tidepool.sources.tables import read_table

#: (id and tokens of the document, start in it, ids)
Piece = tuple[tuple, int, bytes]


class Windows:
    """Open windows of one task. ``add`` returns the sequences that a document completes."""

    def __init__(self, capacity: int, count: int):
        self.capacity, self.count = capacity, count
        self.open: list[list[Piece]] = []
        self.room: list[int] = []

    def add(self, document: tuple, ids: bytes) -> Iterator[list[Piece]]:
        start, size = 0, len(ids) // 4
        while size - start >= self.capacity:
            yield [(document, start, ids[4 * start:4 * (start + self.capacity)])]
            start += self.capacity
        if start == size:
            return
        left = size - start
        fitting = [(room, i) for i, room in enumerate(self.room) if room >= left]
        if fitting:
            i = min(fitting)[1]
        elif len(self.open) < self.count:
            i = len(self.open)
            self.open.append([])
            self.room.append(self.capacity)
        else:
            i = self.room.index(min(self.room))
            cut = start + self.room[i]
            yield [*self.open[i], (document, start, ids[4 * start:4 * cut])]
            self.open[i], self.room[i], start = [], self.capacity, cut
        self.open[i].append((document, start, ids[4 * start:]))
        self.room[i] -= size - start
        if not self.room[i]:
            yield self.open.pop(i)
            self.room.pop(i)


def pack(docs: DataFrame, pairs: BytePairs, end: int, capacity: int = 4096, windows: int = 32,
         text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Pieces of all documents in sequences of ``capacity`` tokens; only the very last may be shorter.

    Returns a row for each piece: doc_id, start (tokens of the document before it),
    length, ids (packed 32-bit integers), doc_tokens, sequence_id and offset in that
    sequence. Every document ends with the token ``end``, so a null or empty text has one
    token. Rows that repeat an id are packed one by one. Other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[doc_id].dataType.simpleString()
    shared = spark.sparkContext.broadcast(pairs)
    last = end.to_bytes(4, "little")

    @returning_memory
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode, open_windows = TaskContext.get().partitionId(), word_encoder(shared.value), Windows(capacity, windows)
        sequence, rows = part << 32, []

        def lay(pieces: list[Piece], number: int | None, offset: int = 0) -> int:
            for (name, size), start, ids in pieces:
                rows.append((name, start, len(ids) // 4, ids, size, part, number, offset))
                offset += len(ids) // 4
            return offset

        def batch() -> pa.RecordBatch:
            done = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), layout)], schema=layout)
            rows.clear()
            return done

        layout = None
        for given in batches:
            layout = layout or pa.schema([
                ("doc_id", given.schema.field(0).type), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                ("doc_tokens", pa.int64()), ("part", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
            for name, ids in zip(given.column(0).to_pylist(), encode(given.column(1))):
                for pieces in open_windows.add((name, len(ids) // 4 + 1), ids + last):
                    lay(pieces, sequence)
                    sequence += 1
                    if len(rows) >= 500:
                        yield batch()
        offset = 0
        for pieces in open_windows.open:
            offset = lay(pieces, None, offset)
        if rows:
            yield batch()

    folder = new_work_dir(spark, "packing") + "/pieces"
    docs.select(doc_id, text).mapInArrow(fill, (
        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, part long, sequence_id long, offset long"
    )).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    full = pieces.where("sequence_id IS NOT NULL").drop("part")

    # what the tasks left open, laid end to end: a row per task says where its part begins
    begins = pieces.where("sequence_id IS NULL").groupBy("part").agg(F.sum("length").alias("size"))
    begins = begins.selectExpr("part", "sum(size) OVER (ORDER BY part) - size AS begin")
    laid = (pieces.where("sequence_id IS NULL").join(F.broadcast(begins), "part")
            .withColumn("at", F.col("begin") + F.col("offset"))
            .withColumn("window", F.explode(F.expr(
                f"sequence(at div {capacity}, (at + length - 1) div {capacity})")))
            .withColumn("skip", F.greatest(F.lit(0), F.col("window") * capacity - F.col("at")))
            .withColumn("size", F.least(F.col("at") + F.col("length"), (F.col("window") + 1) * capacity)
                        - F.col("at") - F.col("skip")))
    merged = laid.select(
        "doc_id", (F.col("start") + F.col("skip")).alias("start"), F.col("size").alias("length"),
        F.expr("substring(ids, int(4 * skip + 1), int(4 * size))").alias("ids"), "doc_tokens",
        (-1 - F.col("window")).alias("sequence_id"), ((F.col("at") + F.col("skip")) % capacity).alias("offset"))
    return full.unionByName(merged)


def packed(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Packs documents by the word tokenizer, with a checksum in place of the ids."""
    pieces = pack(docs, BytePairs.read_merges(tokenizer_file("word_bpe_49k.json", tokenizers)), end=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of at most 4096 tokens."""
    return packed(read_table(spark, folder, "documents"))
