"""Rolling up stored hourly partial aggregates and a reading change feed.

Partials are ``(sensor_id, node, window_start, temp_sum, temp_count,
top_first, top_second)``; a replayed write repeats a row exactly, so (sensor_id,
node, window_start) names a partial and duplicates count once. Merging sums is
done in exact decimal, so the result does not depend on how partials were
grouped; merging top-twos pools the stored values and ranks them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import utc_day
from tidepool.operators.changelog import mean_changes
from tidepool.operators.ordering import quantile_bucket
from tidepool.operators.means import order_free_sum, running_mean_exact, safe_mean
from tidepool.plans.sensors import _DUCK_EXACT_MEAN, _DUCK_UNITS
from tidepool.sources.tables import read_table

PARTIALS = "sensor_partials"
CHANGES = "reading_changes"
PARTIAL_ID = ["sensor_id", "node", "window_start"]


def distinct_partials(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PARTIALS).dropDuplicates(PARTIAL_ID)


def _pooled_top2(df: DataFrame, keys: list[str]) -> DataFrame:
    """Top two of the pooled positive, non-NaN stored tops per key, as two columns.

    Each partial contributes at most two values; the pool is ranked with a
    bounded ``row_number`` (partial limits before the shuffle)."""
    from tidepool.operators.topk import pooled_top_k
    ranked = pooled_top_k(df, keys, ["top_first", "top_second"], 2, True)
    return ranked.groupBy(*keys).agg(
        F.max(F.when(F.col("rank") == 1, F.col("v"))).alias("top_first"),
        F.max(F.when(F.col("rank") == 2, F.col("v"))).alias("top_second"))


def mean_partials_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One mean per sensor from stored hourly sums and counts."""
    p = distinct_partials(spark, folder)
    out = p.groupBy("sensor_id").agg(
        F.count_distinct("window_start").alias("windows"),
        order_free_sum(F.col("temp_sum")).alias("temp_sum"),
        F.sum("temp_count").alias("temp_count"))
    return out.withColumn("mean", safe_mean(F.col("temp_sum"), F.col("temp_count")))


def top2_partials_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One ranked top two per sensor from stored hourly top-twos."""
    from tidepool.operators.topk import pooled_top_k
    p = distinct_partials(spark, folder)
    return pooled_top_k(p, ["sensor_id"], ["top_first", "top_second"], 2, True).select(
        "sensor_id", "v", "rank")


def sensor_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day: count, mean and the two largest positive readings."""
    p = distinct_partials(spark, folder).withColumn("day", utc_day(F.col("window_start")))
    sums = p.groupBy("sensor_id", "day").agg(
        F.sum("temp_count").alias("temp_count"), order_free_sum(F.col("temp_sum")).alias("_sum"))
    tops = _pooled_top2(p, ["sensor_id", "day"])
    out = sums.join(tops, ["sensor_id", "day"], "left")
    return out.select("sensor_id", "day", "temp_count", safe_mean(F.col("_sum"), F.col("temp_count")).alias("mean"),
                      "top_first", "top_second")


def mean_over_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Current mean per sensor from a feed that adds and withdraws readings; the
    same for every row order."""
    c = read_table(spark, folder, CHANGES).where(F.col("temp").isNotNull())
    sign = F.when(F.col("is_add"), F.lit(1)).otherwise(F.lit(-1))
    out = c.groupBy("sensor_id").agg(
        F.sum(sign).cast("bigint").alias("readings"),
        order_free_sum(F.col("temp") * sign).alias("_sum"))
    return out.select("sensor_id", "readings", safe_mean(F.col("_sum"), F.col("readings")).alias("mean"))


def change_feed_mean_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Replays the feed in ``seq`` order and emits every change of a sensor's mean
    as a retraction of the old value and an addition of the new one. Running sums
    are exact decimals over balanced ``seq`` chunks (no sensor is one task)."""
    c = read_table(spark, folder, CHANGES).where(F.col("temp").isNotNull())
    sign = F.when(F.col("is_add"), F.lit(1)).otherwise(F.lit(-1))
    c = c.withColumn("_bucket", quantile_bucket(c, "seq"))
    m = running_mean_exact(c, ["sensor_id"], ["seq"], "_bucket", F.col("temp") * sign, sign, "mean")
    ch = mean_changes(m.drop("is_add"), ["sensor_id"], ["seq"], "mean", bucket_col="_bucket")
    return ch.select("seq", "is_add", "sensor_id", F.col("value").alias("mean"))


# --- brute-force statements of the same results, for DuckDB over the tables ---

_DUCK_PARTIALS = """
WITH p AS (SELECT DISTINCT * FROM sensor_partials)
"""

MEAN_PARTIALS_ROLLUP_SQL = _DUCK_PARTIALS + """
SELECT sensor_id, count(DISTINCT window_start) AS windows, CAST(sum(CAST(temp_sum AS DECIMAL(38, 12))) AS DOUBLE) AS temp_sum,
       sum(temp_count) AS temp_count,
       CASE WHEN sum(temp_count) > 0 THEN CAST(sum(CAST(temp_sum AS DECIMAL(38, 12))) AS DOUBLE) / sum(temp_count) END AS mean
FROM p GROUP BY sensor_id
"""

TOP2_PARTIALS_ROLLUP_SQL = _DUCK_PARTIALS + """
, pool AS (SELECT sensor_id, top_first AS v FROM p UNION ALL SELECT sensor_id, top_second FROM p)
SELECT sensor_id, v, rank FROM (
  SELECT sensor_id, v, CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY v DESC) AS INTEGER) AS rank
  FROM pool WHERE v > 0 AND NOT isnan(v)) WHERE rank <= 2
"""

SENSOR_DAILY_ROLLUP_SQL = _DUCK_PARTIALS + """
, d AS (SELECT *, strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d') AS day FROM p)
, pool AS (SELECT sensor_id, day, top_first AS v FROM d UNION ALL SELECT sensor_id, day, top_second FROM d)
, ranked AS (SELECT sensor_id, day, v, row_number() OVER (PARTITION BY sensor_id, day ORDER BY v DESC) AS r
             FROM pool WHERE v > 0 AND NOT isnan(v))
SELECT s.sensor_id, s.day, s.temp_count, s.mean, t.top_first, t.top_second FROM (
  SELECT sensor_id, day, sum(temp_count) AS temp_count,
         CASE WHEN sum(temp_count) > 0 THEN CAST(sum(CAST(temp_sum AS DECIMAL(38, 12))) AS DOUBLE) / sum(temp_count) END
           AS mean FROM d GROUP BY 1, 2) s
LEFT JOIN (SELECT sensor_id, day, max(v) FILTER (WHERE r = 1) AS top_first, max(v) FILTER (WHERE r = 2) AS top_second
           FROM ranked GROUP BY 1, 2) t USING (sensor_id, day)
"""

MEAN_OVER_CHANGE_FEED_SQL = """
SELECT sensor_id, sum(CASE WHEN is_add THEN 1 ELSE -1 END) AS readings,
       CASE WHEN sum(CASE WHEN is_add THEN 1 ELSE -1 END) > 0
            THEN CAST(sum(CAST(CASE WHEN is_add THEN temp ELSE -temp END AS DECIMAL(38, 12))) AS DOUBLE)
                 / sum(CASE WHEN is_add THEN 1 ELSE -1 END) END AS mean
FROM reading_changes WHERE temp IS NOT NULL GROUP BY sensor_id
"""

CHANGE_FEED_MEAN_CHANGELOG_SQL = """
WITH c AS (SELECT *, CASE WHEN is_add THEN 1 ELSE -1 END AS sgn FROM reading_changes WHERE temp IS NOT NULL)
, m AS (
  SELECT seq, sensor_id, CASE WHEN n > 0 THEN """ + _DUCK_EXACT_MEAN.format(u=_DUCK_UNITS.format(s="s"), n="n") + """ END
         AS mean FROM (
    SELECT seq, sensor_id, sum(CAST(CAST(temp AS VARCHAR) AS DECIMAL(38, 18)) * sgn) OVER w AS s, sum(sgn) OVER w AS n
    FROM c WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
), r AS (
  SELECT *, lag(mean) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev,
         row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS k FROM m
), changed AS (SELECT * FROM r WHERE k = 1 OR mean IS DISTINCT FROM prev)
SELECT seq, false AS is_add, sensor_id, prev AS mean FROM changed WHERE k > 1 AND prev IS NOT NULL
UNION ALL
SELECT seq, true AS is_add, sensor_id, mean FROM changed WHERE mean IS NOT NULL
"""
