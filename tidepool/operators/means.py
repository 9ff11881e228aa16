"""Means that merge: partial (sum, count) pairs and add/withdraw feeds.

Sums of doubles depend on the order of addition. Where a result must not
depend on row order or on how partials were grouped, the sum is taken exactly
in decimal (each double by its shortest decimal form) and rounded to double
once at the end. What a value holds beyond 12 decimal places is summed apart, so small ones count in full. Values without a decimal form (NaN, infinities, or above 10^20 in
size) make a group fall back to the double sum, whose result is then NaN or
infinite regardless of order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,12)"
REST = "decimal(38,32)"


def _finite(v: Column) -> Column:
    """Has an exact decimal form: not NaN, not infinite and below 10^20 in size."""
    return ~F.isnan(v) & (F.abs(v) < F.lit(1e20))


def order_free_sum(v: Column) -> Column:
    """Aggregate: sum of non-null doubles, the same for every order and grouping."""
    main = v.try_cast(EXACT)
    exact = F.sum(F.when(_finite(v), main))
    rest = F.sum(F.when(_finite(v), (v - main.cast("double")).try_cast(REST)))
    nonfinite = F.count(F.when(v.isNotNull() & ~_finite(v), 1))
    plain = F.sum(v)
    return F.when(nonfinite > 0, plain).otherwise(exact.cast("double") + rest.cast("double"))


def safe_mean(total: Column, count: Column) -> Column:
    """total / count, NULL when the count is 0 or less (or NULL)."""
    return F.when(count > 0, total / count)


# Readings below 10^9 in size are summed as decimal(27,18). Their running sums
# (decimal(37,18)) add without Spark rescaling them, and the mean is the quotient
# rounded half up at 18 places, then converted to double.
RUNNING_EXACT = "decimal(27,18)"
EXACT_LIMIT = 1e9


def running_mean_exact(df, group_cols: list[str], order_cols: list[str], bucket_col: str, value: Column,
                       weight: Column, mean_out: str = "mean"):
    """Running mean per group after each row, computed from exact decimal prefix
    sums split over balanced chunks, so a hot group is not one task.

    The mean is the exact quotient rounded once, so two rows have equal means
    exactly when their running means are equal as numbers. NaN, infinities and
    values of 10^9 or more are tracked as running counts: NaN (or +inf and -inf
    together) gives NaN, one sign of infinity gives that infinity, and a huge
    value makes the mean its double sum divided by the weight.
    """
    from pyspark.sql import functions as F
    from tidepool.operators.ordering import running_sums

    finite = ~F.isnan(value) & (F.abs(value) < F.lit(EXACT_LIMIT))
    sums = running_sums(df, group_cols, order_cols, bucket_col, {
        "_s": F.when(finite, value.cast(RUNNING_EXACT)),
        "_w": weight.cast("bigint"),
        "_nan": F.when(F.isnan(value), 1).otherwise(0).cast("bigint"),
        "_pinf": F.when(value == F.lit(float("inf")), 1).otherwise(0).cast("bigint"),
        "_ninf": F.when(value == F.lit(float("-inf")), 1).otherwise(0).cast("bigint"),
        "_big": F.when(~F.isnan(value) & (F.abs(value) >= F.lit(EXACT_LIMIT))
                       & (F.abs(value) < F.lit(float("inf"))), value).otherwise(F.lit(0.0)),
    })
    exact = (F.col("_s").cast("decimal(38,18)") / F.col("_w").cast("decimal(20,0)")).cast("double")
    mean = (F.when(F.col("_w") <= 0, F.lit(None).cast("double"))
            .when((F.col("_nan") > 0) | ((F.col("_pinf") > 0) & (F.col("_ninf") > 0)), F.lit(float("nan")))
            .when(F.col("_pinf") > 0, F.lit(float("inf")))
            .when(F.col("_ninf") > 0, F.lit(float("-inf")))
            .when(F.col("_big") != 0, (F.col("_s").cast("double") + F.col("_big")) / F.col("_w"))
            .otherwise(exact))
    return sums.withColumn(mean_out, mean).drop("_s", "_w", "_nan", "_pinf", "_ninf", "_big")
