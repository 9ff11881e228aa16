"""Stateful stream operators built on ``applyInPandasWithState``.

Each keeps a small, bounded state per key (a sum and a weight, or two values) in Spark's state
store, so results carry over micro-batches and restarts from the checkpoint.
Within a micro-batch a key's rows are taken in the given order; across
micro-batches, later batches are taken to hold later rows.

The batch jobs in ``tidepool.plans`` compute the same results with window
scans; tests run both and compare.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal, getcontext
from typing import Iterator

import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.session import ship_package


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return a == b or (math.isnan(a) and math.isnan(b))


_SCALE = Decimal(1).scaleb(-18)
_EXACT_LIMIT = 1e9


def _exact(v: float) -> Decimal:
    """A double as the 18-place decimal Spark's cast gives (shortest text form, half up)."""
    return Decimal(repr(v)).quantize(_SCALE, rounding=ROUND_HALF_UP)


def _exact_mean(total: Decimal, weight: int, nans: int, pinf: int, ninf: int, big: float):
    """The running mean as ``running_mean_exact`` computes it in batch."""
    if weight <= 0:
        return None
    if nans > 0 or (pinf > 0 and ninf > 0):
        return float("nan")
    if pinf > 0:
        return float("inf")
    if ninf > 0:
        return float("-inf")
    if big != 0.0:
        return (float(total) + big) / weight
    return float((total / Decimal(weight)).quantize(_SCALE, rounding=ROUND_HALF_UP))


def mean_changelog_stream(rows: DataFrame, key_col: str, order_cols: list[str], value_col: str,
                          weight_col: str | None, out_schema: str, carry_cols: list[str],
                          mean_name: str = "mean") -> DataFrame:
    """Running mean per key as a changelog: ``(*carry_cols, is_add, key, mean)``.

    The state holds the exact decimal running sum, the weight, counts of NaN and
    infinite values, and the last emitted mean; the mean is computed exactly as
    the batch job does. A row whose new mean equals the old one (NaN equals NaN)
    emits nothing; otherwise the old mean is retracted (if it was not NULL) and
    the new one added (if not NULL). pandas cannot tell NaN from NULL on the way
    back to Spark, so a NaN mean travels as a flag and is restored afterwards.
    """
    state_schema = ("total STRING, weight BIGINT, nans BIGINT, pinf BIGINT, ninf BIGINT, big DOUBLE, "
                    "mean DOUBLE, seen BOOLEAN")
    flagged_schema = out_schema + ", _nan BOOLEAN"

    def step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        getcontext().prec = 80
        if state.exists:
            t, weight, nans, pinf, ninf, big, mean, seen = state.get
            total = Decimal(t)
        else:
            total, weight, nans, pinf, ninf, big, mean, seen = Decimal(0), 0, 0, 0, 0, 0.0, None, False
        out = []
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        batch = pd.concat(frames).sort_values(order_cols, kind="mergesort")
        for rec in batch.itertuples(index=False):
            r = rec._asdict()
            v = float(r[value_col])
            weight += 1 if weight_col is None else int(r[weight_col])
            if math.isnan(v):
                nans += 1
            elif v == math.inf:
                pinf += 1
            elif v == -math.inf:
                ninf += 1
            elif abs(v) >= _EXACT_LIMIT:
                big += v
            else:
                total += _exact(v)
            new = _exact_mean(total, weight, nans, pinf, ninf, big)
            if not seen or not _same(new, mean):
                carry = [r[c] for c in carry_cols]
                if seen and mean is not None:
                    out.append((*carry, False, key[0], mean, math.isnan(mean)))
                if new is not None:
                    out.append((*carry, True, key[0], new, math.isnan(new)))
            mean, seen = new, True
        state.update((str(total), weight, nans, pinf, ninf, big, mean, seen))
        if out:
            yield pd.DataFrame(out, columns=[*carry_cols, "is_add", key_col, mean_name, "_nan"])

    ship_package(rows.sparkSession)
    out = rows.groupBy(key_col).applyInPandasWithState(step, flagged_schema, state_schema, "append",
                                                       GroupStateTimeout.NoTimeout)
    restored = F.when(F.col("_nan"), F.lit(float("nan"))).otherwise(F.col(mean_name))
    return out.withColumn(mean_name, restored).drop("_nan")


def top2_changelog_stream(rows: DataFrame, key_col: str, order_cols: list[str], value_col: str,
                          out_schema: str, carry_cols: list[str]) -> DataFrame:
    """Top two positive, non-NaN values per key, re-emitted on every row:
    ``(*carry_cols, is_add, rank, key, v)``. The state is the two values."""
    state_schema = "first DOUBLE, second DOUBLE"

    def step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, second = state.get if state.exists else (None, None)
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        batch = pd.concat(frames).sort_values(order_cols, kind="mergesort")
        out = []
        for rec in batch.itertuples(index=False):
            r = rec._asdict()
            carry = [r[c] for c in carry_cols]
            for rank, v in ((1, first), (2, second)):
                if v is not None:
                    out.append((*carry, False, rank, key[0], v))
            v = r[value_col]
            if v is not None and not math.isnan(v) and v > 0:
                if first is None or v > first:
                    first, second = v, first
                elif second is None or v > second:
                    second = v
            for rank, v in ((1, first), (2, second)):
                if v is not None:
                    out.append((*carry, True, rank, key[0], v))
        state.update((first, second))
        if out:
            yield pd.DataFrame(out, columns=[*carry_cols, "is_add", "rank", key_col, "v"])

    ship_package(rows.sparkSession)
    return rows.groupBy(key_col).applyInPandasWithState(step, out_schema, state_schema, "append",
                                                        GroupStateTimeout.NoTimeout)
