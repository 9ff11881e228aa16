"""Rows by intervals of offsets, without comparing every interval with every row.

Offsets are cut into blocks of equal length. Intervals and rows meet only within a block, and an
interval is looked at once for every block that it reaches into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 65_536


def _block(name: str, length: int):
    return F.floor(F.col(name) / length)


def merged_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Joins ranges (keys, first, last; both ends included) that overlap or touch."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("_new", F.when(F.col("first") <= before + 1, 0).otherwise(1))
    groups = starts.withColumn("_group", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return groups.groupBy(*keys, "_group").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_group")


def ranges_of(rows: DataFrame, keys: list[str], at: str, length: int = BLOCK) -> DataFrame:
    """(keys, first, last) for the unbroken runs of ``at`` in each block; repeated values count once."""
    placed = rows.select(*keys, at).distinct().withColumn("_block", _block(at, length))
    run = F.col(at) - F.row_number().over(Window.partitionBy(*keys, "_block").orderBy(at))
    return placed.withColumn("_run", run).groupBy(*keys, "_block", "_run").agg(F.min(at).alias("first"), F.max(at).alias("last")).select(*keys, "first", "last")


def outside(rows: DataFrame, ranges: DataFrame, keys: list[str], at: str, length: int = BLOCK) -> DataFrame:
    """The ``rows`` whose ``at`` lies in none of the ``ranges`` of its keys.

    In each block, one pass in order carries the furthest end of the ranges begun so far.
    """
    placed = rows.select(*keys, _block(at, length).alias("_block"), F.col(at).alias("_at"), F.lit(None).cast("bigint").alias("_end"), F.struct("*").alias("_row"))
    blocks = placed.select(*keys, "_block").distinct()
    start = F.col("_block") * length
    reached = ranges.join(blocks, keys).where((F.col("first") < start + length) & (F.col("last") >= start))
    begun = reached.select(*keys, "_block", F.greatest("first", start).alias("_at"), F.col("last").alias("_end"), F.lit(None).cast(placed.schema["_row"].dataType).alias("_row"))
    order = Window.partitionBy(*keys, "_block").orderBy("_at", F.col("_row").isNotNull())
    swept = placed.unionByName(begun).withColumn("_end", F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return swept.where(F.col("_row").isNotNull() & (F.col("_end").isNull() | (F.col("_end") < F.col("_at")))).select("_row.*")


def within(intervals: DataFrame, rows: DataFrame, keys: list[str], first: str, end: str, at: str, length: int = BLOCK) -> DataFrame:
    """Each interval joined to the ``rows`` of its keys with ``first`` <= ``at`` < ``end``.

    Only the rows of an interval's first and last block can fail that test.
    """
    reached = F.when(F.col(first) < F.col(end), F.sequence(_block(first, length), F.floor((F.col(end) - 1) / length)))
    cut = intervals.withColumn("_block", F.explode(reached))
    met = cut.join(rows.withColumn("_block", _block(at, length)), [*keys, "_block"])
    return met.where((F.col(at) >= F.col(first)) & (F.col(at) < F.col(end))).drop("_block")
