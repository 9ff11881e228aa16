"""Intervals of offsets against plain loops. All rows are made up for the tests."""

import random
import tempfile

from pyspark.sql import functions as F

from tidepool.operators.intervals import merged_ranges, outside, ranges_of, within
from tidepool.sources.topics import RECORD_ID
from tidepool.streaming.ledger import RecordLedger


def test_ranges_and_the_rows_outside_them(spark):
    rng = random.Random(1)
    taken = sorted({(k, rng.randrange(60)) for k in "ab" for _ in range(70)})
    frame = spark.createDataFrame(taken * 2, "k string, at long")
    ranges = merged_ranges(ranges_of(frame, ["k"], "at", length=8), ["k"])
    got = sorted(map(tuple, ranges.collect()))
    assert {(k, i) for k, first, last in got for i in range(first, last + 1)} == set(taken)
    assert all((k, first - 1) not in taken and (k, last + 1) not in taken for k, first, last in got)
    rows = spark.createDataFrame([(k, i, "x") for k in "abc" for i in range(-9, 70)] * 2, "k string, at long, first string")
    left = sorted(map(tuple, outside(rows, ranges, ["k"], "at", length=8).collect()))
    assert left == sorted((k, i, "x") for k in "abc" for i in range(-9, 70) if (k, i) not in taken for _ in range(2))


def test_rows_within_overlapping_intervals(spark):
    rng = random.Random(2)
    intervals = [(n, rng.choice("ab"), *rng.choices(range(50), k=2)) for n in range(40)]
    rows = [(k, i) for k in "abc" for i in range(0, 50, 3)]
    got = within(spark.createDataFrame(intervals, "n int, k string, lo long, hi long"), spark.createDataFrame(rows, "k string, at long"),
                 ["k"], "lo", "hi", "at", length=7)
    want = sorted((n, k, i) for n, k, lo, hi in intervals for j, i in rows if j == k and lo <= i < hi)
    assert sorted(map(tuple, got.select("n", "k", "at").collect())) == want


def test_ledger_takes_each_record_once_in_two_folders(spark):
    path, rng = tempfile.mkdtemp(), random.Random(3)
    records = [("t", p, i) for p in range(2) for i in range(40)]
    rng.shuffle(records)
    batches = [records[i:i + 16] + rng.choices(records[:i + 16], k=6) for i in range(0, 80, 16)]
    taken = []
    for number, batch in enumerate(batches):
        frame = spark.createDataFrame(batch, "topic string, partition int, offset long")
        for _ in range(2):  # every micro-batch runs twice, as after a failure before its commit
            fresh = [tuple(r) for r in RecordLedger(path).fresh(frame, number).select(*RECORD_ID).collect()]
            RecordLedger(path).note(spark.createDataFrame(fresh or [], frame.schema), number)
        taken += fresh
    assert sorted(taken) == sorted(records)
    ranges = RecordLedger(path).taken.read(spark)
    assert sorted(map(tuple, ranges.collect())) == [("t", 0, 0, 39), ("t", 1, 0, 39)]
    assert ranges.select(F.input_file_name()).distinct().count() <= 2
