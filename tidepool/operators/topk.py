"""Per-key top-k.

``top_k`` ranks with ``row_number`` and keeps ranks up to k. Catalyst turns
that filter into a ``WindowGroupLimit`` on both sides of the shuffle, so each
map task sends at most k rows per key: a hot key costs no more than a cold one.
Equal values take consecutive ranks (a tie with the leader takes second place).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rankable(v: Column, positive_only: bool = False) -> Column:
    """The value when it can be ranked: not NULL, not NaN and, optionally, above 0."""
    ok = v.isNotNull() & ~F.isnan(v)
    if positive_only:
        ok = ok & (v > 0)
    return ok


def top_k(df: DataFrame, key_cols: list[str], value_col: str, k: int = 2, positive_only: bool = False,
          value_out: str = "v", rank_out: str = "rank") -> DataFrame:
    """``(*key_cols, v, rank)`` for ranks 1..k, largest first."""
    if k < 1:
        raise ValueError("k must be at least 1")
    v = F.col(value_col)
    w = Window.partitionBy(*key_cols).orderBy(F.col(value_out).desc())
    ranked = (df.where(rankable(v, positive_only))
              .select(*key_cols, v.alias(value_out))
              .withColumn(rank_out, F.row_number().over(w)))
    return ranked.where(F.col(rank_out) <= k).select(*key_cols, value_out, rank_out)


def pooled_top_k(df: DataFrame, key_cols: list[str], value_cols: list[str], k: int = 2,
                 positive_only: bool = False, value_out: str = "v", rank_out: str = "rank") -> DataFrame:
    """Top-k over the pooled values of several columns (for merging stored partial
    top-k rows): each row contributes every one of ``value_cols``."""
    stacked = df.select(*key_cols, F.explode(F.array(*[F.col(c).cast("double") for c in value_cols])).alias("_v"))
    return top_k(stacked, key_cols, "_v", k, positive_only, value_out, rank_out)
