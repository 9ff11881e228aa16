"""Usual temperature levels of sensors: readings far from them, and groups of sensors with like levels.

Exact ranks come from running counts over balanced ranges, so a sensor with a third of all
readings is no single task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.means import order_free_sum
from tidepool.operators.ordering import quantile_bucket, running_sums
from tidepool.plans.sensors import _DUCK_READINGS, readings
from tidepool.sinks.targets import own_table

LEVELS = {"p10": 10, "p50": 50, "p90": 90}
#: Readings of a sensor that one window looks through, besides those just before them.
STRETCH = 1000


def _finite(readings_df: DataFrame) -> DataFrame:
    return readings_df.where(~F.isnan("temp") & (F.abs("temp") < float("inf")))


def outliers(readings_df: DataFrame, span: int = 24, limit: float = 10.0) -> DataFrame:
    """Readings more than ``limit`` away from the lower median of the sensor's ``span`` readings before them.

    Equal readings count once, and only finite ones. A sensor's readings are numbered in order of time, then
    temperature, and cut into stretches; the last ``span`` of a stretch also go to the next one.
    """
    once = own_table(_finite(readings_df).select("id", "ts", "temp").distinct(), "readings")
    placed = once.withColumn("bucket", quantile_bucket(once, "ts"))
    numbered = running_sums(placed, ["id"], ["ts", "temp"], "bucket", {"number": F.lit(1).cast("bigint")})
    size = max(STRETCH, span)
    own = F.expr(f"(number - 1) div {size}")
    also = F.when((F.col("number") - 1) % size >= size - span, F.array(own, own + 1)).otherwise(F.array(own))
    before = Window.partitionBy("id", "stretch").orderBy("number").rowsBetween(-span, -1)
    level = F.get(F.array_sort(F.collect_list("temp").over(before)), (span + 1) // 2 - 1)
    judged = numbered.withColumn("stretch", F.explode(also)).withColumn("level", level)
    return judged.where((F.col("stretch") == own) & (F.col("number") > span) & (F.abs(F.col("temp") - F.col("level")) > limit)).select(
        "id", "ts", "temp", "level")


def sensor_outliers(spark: SparkSession, folder: str, on_bad_line: str = "skip") -> DataFrame:
    """Readings over 10 degrees away from the level of the sensor's 24 readings before them."""
    return outliers(readings(spark, folder, on_bad_line))


SENSOR_OUTLIERS_SQL = _DUCK_READINGS + """
, once AS (SELECT DISTINCT id, ts, temp FROM readings WHERE isfinite(temp))
, judged AS (
  SELECT *, count(*) OVER w AS n, list_sort(list(temp) OVER w)[12] AS level
  FROM once WINDOW w AS (PARTITION BY id ORDER BY ts, temp ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT id, ts, temp, level FROM judged WHERE n = 24 AND abs(temp - level) > 10
"""


def sensor_levels(readings_df: DataFrame) -> DataFrame:
    """Per sensor, its number ``n`` of finite readings and the temperatures at 10, 50 and 90 percent of their ranks, exactly."""
    counts = own_table(_finite(readings_df).groupBy("id", "temp").agg(F.count("*").alias("copies")), "temperatures")
    placed = counts.withColumn("bucket", quantile_bucket(counts, "temp"))
    ranked = running_sums(placed, ["id"], ["temp"], "bucket", {"rank": F.col("copies")})
    at = [F.min(F.when(F.col("rank") >= F.expr(f"(n * {share} + 99) div 100"), F.col("temp"))).alias(name) for name, share in LEVELS.items()]
    return ranked.join(counts.groupBy("id").agg(F.sum("copies").alias("n")), "id").groupBy("id", "n").agg(*at)


def _nearest(centres: list[list[float]]) -> Column:
    """Number (from 1) of the nearest centre, the lowest of equally near ones."""
    away = [sum(((F.col(name) - x) * (F.col(name) - x) for name, x in zip(LEVELS, centre)), F.lit(0.0)) for centre in centres]
    return F.array_min(F.array(*[F.struct(d.alias("away"), F.lit(j).alias("j")) for j, d in enumerate(away, 1)])).getField("j")


def level_clusters(levels: DataFrame, k: int = 4) -> DataFrame:
    """Adds ``cluster`` (1 to ``k``) to sensor levels by k-means, with the same result for any order of rows.

    The first centres are sensors at even distances in the order of their levels. Only the
    centres pass through the driver, and every pass is one aggregate.
    """
    levels = own_table(levels, "levels")
    placed = levels.withColumn("bucket", quantile_bucket(levels, "p50"))
    placed = running_sums(placed, [], ["p50", "p10", "p90", "id"], "bucket", {"place": F.lit(1).cast("bigint")})
    count = levels.count()
    if not count:
        return levels.withColumn("cluster", F.lit(None).cast("int"))
    first = [-(-(2 * j - 1) * count // (2 * k)) for j in range(1, k + 1)]
    found = {row.place: [row[name] for name in LEVELS] for row in placed.where(F.col("place").isin(first)).collect()}
    centres, before = [found[place] for place in first], F.lit(0)
    while True:
        now = _nearest(centres)
        groups = levels.groupBy(now.alias("cluster")).agg(
            F.count("*").alias("size"), F.count(F.when(now != before, 1)).alias("moved"), *[order_free_sum(F.col(name)).alias(name) for name in LEVELS]).collect()
        if not any(group.moved for group in groups):
            return levels.withColumn("cluster", now)
        centres, before = list(centres), now
        for group in groups:
            centres[group.cluster - 1] = [group[name] / group.size for name in LEVELS]


def sensor_profile_clusters_features(spark: SparkSession, folder: str, on_bad_line: str = "skip") -> DataFrame:
    """Every sensor with its low, middle and high temperature and its cluster among four."""
    return level_clusters(sensor_levels(readings(spark, folder, on_bad_line))).select("id", "n", *LEVELS, "cluster")
