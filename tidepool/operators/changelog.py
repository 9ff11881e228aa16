"""Add/retract changelogs of continuously updated results.

A changelog row is ``(is_add, ...)``: ``is_add = false`` withdraws a row that
was emitted earlier and ``true`` emits a new one. Spark's own update mode emits
only the new value per key and batch; these operators produce the full
retract-then-add sequence per input row, in batch, from ordered scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def same_value(a: Column, b: Column) -> Column:
    """Null-safe equality where NaN equals NaN (Spark's floating-point equality)."""
    return a.eqNullSafe(b)


def mean_changes(df: DataFrame, key_cols: list[str], order_cols: list[str], mean_col: str,
                 bucket_col: str | None = None) -> DataFrame:
    """One row per emitted change: the old mean retracted (if it was not NULL) and
    the new one added (if not NULL), whenever the mean differs from the row before
    (NaN equals NaN). Output adds ``is_add`` and ``value`` to the row's columns.

    With ``bucket_col`` (monotone in the order), the previous row comes from the
    bucketed scan, so no key is one task; without it, from a per-key ``lag``."""
    if bucket_col is not None:
        from tidepool.operators.ordering import neighbour_in_order
        staged = neighbour_in_order(df.withColumn("_row", F.lit(True)), key_cols, order_cols, bucket_col,
                                    [mean_col, "_row"], "previous", "_p_")
        staged = (staged.withColumn("_prev", F.col("_p_" + mean_col))
                  .withColumn("_first", F.col("_p__row").isNull())
                  .drop("_row", "_p__row", "_p_" + mean_col))
    else:
        w = Window.partitionBy(*key_cols).orderBy(*order_cols)
        staged = (df.withColumn("_prev", F.lag(mean_col).over(w))
                  .withColumn("_first", F.lag(F.lit(1)).over(w).isNull()))
    changed = F.col("_first") | ~same_value(F.col(mean_col), F.col("_prev"))
    retract = F.when(~F.col("_first") & F.col("_prev").isNotNull(),
                     F.struct(F.lit(False).alias("is_add"), F.col("_prev").alias("value")))
    add = F.when(F.col(mean_col).isNotNull(),
                 F.struct(F.lit(True).alias("is_add"), F.col(mean_col).alias("value")))
    rows = F.filter(F.array(retract, add), lambda x: x.isNotNull())
    out = staged.where(changed).withColumn("_chg", F.explode(rows))
    keep = [c for c in df.columns]
    return out.select(*keep, F.col("_chg.is_add").alias("is_add"), F.col("_chg.value").alias("value"))


def top2_changes(df: DataFrame, before_first: str, before_second: str, first: str, second: str) -> DataFrame:
    """For each row, retract the ranked rows held before it and add the ones held
    after it, changed or not: adds ``is_add``, ``rank`` and ``v``."""
    def ranked(is_add: bool, v: str, rank: int) -> Column:
        return F.when(F.col(v).isNotNull(), F.struct(F.lit(is_add).alias("is_add"), F.lit(rank).alias("rank"),
                                                     F.col(v).alias("v")))
    rows = F.filter(F.array(ranked(False, before_first, 1), ranked(False, before_second, 2),
                            ranked(True, first, 1), ranked(True, second, 2)), lambda x: x.isNotNull())
    out = df.withColumn("_chg", F.explode(rows))
    return out.select(*df.columns, F.col("_chg.is_add").alias("is_add"), F.col("_chg.rank").alias("rank"),
                      F.col("_chg.v").alias("v"))


def upsert_changes(df: DataFrame, prev_value: str, prev_exists: str, value: str) -> DataFrame:
    """Upsert changelog: the first message of a key adds its value; a later one
    with a different value (NULL equals NULL) retracts the previous value and adds
    the new; an equal value emits nothing. Adds ``is_add`` and ``change``."""
    first = ~F.col(prev_exists)
    changed = first | ~F.col(value).eqNullSafe(F.col(prev_value))
    retract = F.when(~first, F.struct(F.lit(False).alias("is_add"), F.col(prev_value).alias("change")))
    add = F.struct(F.lit(True).alias("is_add"), F.col(value).alias("change"))
    rows = F.filter(F.array(retract, add), lambda x: x.isNotNull())
    out = df.where(changed).withColumn("_chg", F.explode(rows))
    return out.select(*df.columns, F.col("_chg.is_add").alias("is_add"), F.col("_chg.change").alias("change"))
