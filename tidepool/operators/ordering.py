"""Ordered scans that do not funnel a whole group or the whole table into one task.

An ordered scan ("the largest value seen so far", "the next row of this user")
is naturally a window over an ordered partition. When the partition is the
whole table, or one hot key, a plain window runs in one task. These operators
cut the order into balanced buckets first:

1. ``quantile_bucket`` cuts a numeric order column at approximate quantiles, so
   every bucket holds about the same number of rows however skewed the data.
2. The scan runs inside each (group, bucket) chunk as an ordinary window.
3. Each chunk gets a carry-in computed from a small per-chunk summary (one row
   per chunk), which is merged with the in-chunk result.

A bucket is a contiguous range of the first order column, so rows equal in it
share a bucket and every chunk is a contiguous stretch of its group's order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


BUCKETS_PER_PARTITION = 4


def default_buckets(df: DataFrame) -> int:
    """Four buckets per shuffle partition (at least 8). Buckets reach partitions by
    hash; with several per partition the fullest partition holds about 2.5 times
    the average instead of about 5 times with one each."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, BUCKETS_PER_PARTITION * partitions)


def _search(c: Column, bounds: list[float], lo: int) -> Column:
    if not bounds:
        return F.lit(lo)
    mid = len(bounds) // 2
    return F.when(c < F.lit(bounds[mid]), _search(c, bounds[:mid], lo)).otherwise(
        _search(c, bounds[mid + 1:], lo + mid + 1))


ROWS_PER_BUCKET_CONF = "tidepool.ordering.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 100_000


def quantile_bounds(df: DataFrame, order_col: str, buckets: int | None = None,
                    relative_error: float | None = None, one_in: int = 1) -> list[float]:
    """Approximate quantiles cutting a numeric column into balanced buckets.

    One aggregate job returns the row count and a quantile sketch to the driver
    (at most ``buckets - 1`` numbers). The number of buckets follows the data:
    about ``tidepool.ordering.rowsPerBucket`` rows each (100,000 by default),
    at most ``buckets`` (four per shuffle partition by default). Any bounds give
    correct scans; good bounds only balance the work, so they may come from a
    cheaper column that follows the order closely, or from a sample of one in
    ``one_in`` rows.
    """
    n = buckets or default_buckets(df)
    if n <= 1:
        return []
    per_bucket = int(df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET)))
    probs = [i / n for i in range(1, n)]
    err = relative_error if relative_error is not None else 1.0 / (4 * n)
    row = df.agg(F.count(order_col).alias("rows"),
                 F.percentile_approx(F.col(order_col).cast("double"), probs, int(1 / err)).alias("q")).first()
    wanted = max(1, min(n, math.ceil((row["rows"] or 0) * one_in / max(1, per_bucket))))
    found = row["q"] or []
    picked = [found[round(k * n / wanted) - 1] for k in range(1, wanted)] if wanted > 1 else []
    return sorted({float(x) for x in picked if x is not None and not math.isnan(x)})


def bucket_of(c: Column, bounds: list[float]) -> Column:
    """Index of the bucket holding ``c`` (a binary search over the bounds in a
    JVM expression); NULL for NULL."""
    c = c.cast("double")
    return F.when(c.isNotNull(), _search(c, bounds, 0))


def quantile_bucket(df: DataFrame, order_col: str, buckets: int | None = None,
                    relative_error: float | None = None) -> Column:
    """Bucket index of a numeric column, cut at its own approximate quantiles."""
    return bucket_of(F.col(order_col), quantile_bounds(df, order_col, buckets, relative_error))


def previous_max(df: DataFrame, value_col: str, order_cols: list[str], bucket_col: str,
                 out_col: str) -> DataFrame:
    """Adds ``out_col`` = max of ``value_col`` over all rows strictly earlier in
    ``order_cols`` order (whole table, no key); NULL when there are none.

    ``bucket_col`` must be monotone in the order (``quantile_bucket`` of the first
    order column). The per-bucket carry table has one row per bucket, a bound set
    by the caller, so it is broadcast.
    """
    per_bucket = df.groupBy(bucket_col).agg(F.max(value_col).alias("_bucket_max"))
    before = Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(bucket_col, F.max("_bucket_max").over(before).alias("_carry"))
    in_bucket = (Window.partitionBy(bucket_col).orderBy(*order_cols)
                 .rowsBetween(Window.unboundedPreceding, -1))
    return (df.join(F.broadcast(carry), bucket_col, "left")
            .withColumn(out_col, F.greatest(F.col("_carry"), F.max(value_col).over(in_bucket)))
            .drop("_carry"))


def neighbour_in_order(df: DataFrame, group_cols: list[str], order_cols: list[str], bucket_col: str,
                       fetch_cols: list[str], direction: str = "next", prefix: str | None = None) -> DataFrame:
    """Adds ``<prefix><c>`` for each fetched column: its value on the next (or
    previous) row of the same group in ``order_cols`` order, NULL at the end.

    ``group_cols`` may be empty for one unkeyed sequence; group and bucket values
    must not be NULL. Inside a chunk this is ``lead``/``lag``; at a chunk's edge
    the neighbour is the first (last) row of the group's next (previous)
    non-empty chunk. Those edge rows come from a per-chunk ``min_by``/``max_by``
    aggregate, partially aggregated before its shuffle, so only one row per chunk
    and map task moves. The final equi-join on (group, bucket) keeps the
    window's partitioning, so the rows are not shuffled again.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction is 'next' or 'previous'")
    prefix = prefix if prefix is not None else ("next_" if direction == "next" else "prev_")
    keys = list(group_cols) + [bucket_col]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    fetched = F.struct(*[F.col(c) for c in fetch_cols])
    step = F.lead if direction == "next" else F.lag
    order_key = F.struct(*[F.col(c) for c in order_cols])
    edge_pick = F.min_by if direction == "next" else F.max_by
    inner = (df.withColumn("_nb", step(fetched).over(w))
             .withColumn("_leave", step(F.lit(1)).over(w).isNull()))
    edges = df.groupBy(*keys).agg(edge_pick(fetched, order_key).alias("_edge"))
    chunk_w = Window.partitionBy(*group_cols).orderBy(bucket_col) if group_cols else Window.orderBy(bucket_col)
    across = edges.select(*keys, step("_edge").over(chunk_w).alias("_across"))
    joined = inner.join(across, keys, "left")
    nb = F.when(F.col("_leave"), F.col("_across")).otherwise(F.col("_nb"))
    return joined.select(*[F.col(c) for c in df.columns],
                         *[nb.getField(c).alias(prefix + c) for c in fetch_cols])


def _top2_merge(f1: Column, s1: Column, f2: Column, s2: Column) -> tuple[Column, Column]:
    """Top two of the union of two top-two pairs (duplicates kept)."""
    first = F.greatest(f1, f2)
    second = F.greatest(F.when(f1.isNotNull() & f2.isNotNull(), F.least(f1, f2)), s1, s2)
    return first, second


def _prefix_top2(df: DataFrame, part_cols: list[str], order_cols: list[str], value_col: str,
                 first_out: str, second_out: str) -> DataFrame:
    """Running top two of non-null values up to and including each row, inside each partition."""
    base = Window.partitionBy(*part_cols).orderBy(*order_cols) if part_cols else Window.orderBy(*order_cols)
    upto = base.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = base.rowsBetween(Window.unboundedPreceding, -1)
    v = F.col(value_col)
    return (df.withColumn(first_out, F.max(v).over(upto))
            .withColumn("__before_max", F.max(v).over(before))
            .withColumn("__cand", F.when(F.col("__before_max").isNotNull() & v.isNotNull(), F.least(v, F.col("__before_max"))))
            .withColumn(second_out, F.max("__cand").over(upto))
            .drop("__before_max", "__cand"))


def running_top2(df: DataFrame, group_cols: list[str], order_cols: list[str], bucket_col: str,
                 value_col: str, first_out: str = "first", second_out: str = "second",
                 before_first_out: str | None = None, before_second_out: str | None = None) -> DataFrame:
    """Adds the largest and second largest non-null ``value_col`` over the group's
    rows up to and including each row; equal values fill both places. Optionally
    also the pair as it stood just before the row. Group and bucket values must
    not be NULL.

    Max is exact in any grouping, so the two-level form gives exactly the result
    of one sequential scan.
    """
    keys = list(group_cols) + [bucket_col]
    inner = _prefix_top2(df, keys, order_cols, value_col, "_f", "_s")
    chunk_order = Window.partitionBy(*keys).orderBy(*order_cols)
    inner = inner.withColumn("_prev", F.lag(F.struct("_f", "_s")).over(chunk_order))
    order_key = F.struct(*[F.col(c) for c in order_cols])
    chunk = inner.groupBy(*keys).agg(F.max_by(F.struct("_f", "_s"), order_key).alias("_tot"))
    slots = chunk.select(*keys, F.posexplode(F.array(F.col("_tot._f"), F.col("_tot._s"))).alias("_slot", "_v"))
    pooled = _prefix_top2(slots, list(group_cols), [bucket_col, "_slot"], "_v", "_pf", "_ps")
    pw = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy(bucket_col, "_slot")
    carry = (pooled.withColumn("_carry", F.lag(F.struct("_pf", "_ps")).over(pw))
             .where(F.col("_slot") == 0)
             .select(*keys, "_carry"))
    joined = inner.join(carry, keys, "left")
    cf, cs = F.col("_carry._pf"), F.col("_carry._ps")
    first, second = _top2_merge(cf, cs, F.col("_f"), F.col("_s"))
    extra = []
    if before_first_out or before_second_out:
        bf, bs = _top2_merge(cf, cs, F.col("_prev._f"), F.col("_prev._s"))
        extra = [bf.alias(before_first_out or "_bf"), bs.alias(before_second_out or "_bs")]
    return joined.select(*[F.col(c) for c in df.columns], first.alias(first_out), second.alias(second_out),
                         *extra)


def running_sums(df: DataFrame, group_cols: list[str], order_cols: list[str], bucket_col: str,
                 values: dict[str, Column]) -> DataFrame:
    """Adds, for each named value, its sum over the group's rows up to and
    including each row. Inside a chunk it is a running window sum; each chunk
    adds the total of the group's earlier chunks. Exact for integers and
    decimals, whose sums do not depend on grouping. Group and bucket values must
    not be NULL."""
    keys = list(group_cols) + [bucket_col]
    staged = df.select("*", *[v.alias(f"_v_{n}") for n, v in values.items()])
    upto = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = staged.select("*", *[F.sum(f"_v_{n}").over(upto).alias(f"_in_{n}") for n in values])
    totals = staged.groupBy(*keys).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    before = ((Window.partitionBy(*group_cols) if group_cols else Window).orderBy(bucket_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(*keys, *[F.sum(f"_t_{n}").over(before).alias(f"_c_{n}") for n in values])
    joined = inner.join(carry, keys, "left")
    # carries are cast back to the running-sum type, so adding them never rescales a decimal
    types = {n: joined.schema[f"_in_{n}"].dataType for n in values}
    return joined.select(*[F.col(c) for c in df.columns],
                         *[(F.coalesce(F.col(f"_c_{n}").cast(types[n]), F.lit(0).cast(types[n]))
                            + F.coalesce(F.col(f"_in_{n}"), F.lit(0).cast(types[n]))).alias(n) for n in values])
