"""Learned views of the event data: sensor profile clusters and order-to-pay propensity.

Both train with Spark MLlib on features built by DataFrame aggregations, so
training data never passes through the driver; only the fitted model (a few
centres or coefficients) does.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans import behaviour as B
from tidepool.plans import sensors as S

PROFILE_FEATURES = ["mean", "stddev", "p10", "p50", "p90", "spread"]


def sensor_profiles(readings: DataFrame) -> DataFrame:
    """Per sensor: the shape of its finite temperatures (location, spread, skew through quantiles)."""
    r = readings.where(~F.isnan("temp") & (F.abs("temp") < F.lit(float("inf"))))
    q = F.percentile_approx("temp", [0.1, 0.5, 0.9], 1000)
    out = r.groupBy("id").agg(F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("mean"),
                              F.coalesce(F.stddev_samp("temp"), F.lit(0.0)).alias("stddev"), q.alias("_q"))
    return out.select("id", "readings", "mean", "stddev", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p90"), (F.col("_q")[2] - F.col("_q")[0]).alias("spread"))


def cluster_profiles(profiles: DataFrame, k: int = 3, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """K-means over standardised profile features; adds ``cluster`` and ``distance``
    (to the assigned centre, in standardised units)."""
    assembled = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="_raw").transform(profiles)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="cluster").fit(scaled)
    centres = model.clusterCenters()
    out = model.transform(scaled)
    centre_of = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    diff = F.zip_with(vector_to_array("_features"), F.element_at(centre_of, F.col("cluster") + 1),
                      lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return out.withColumn("distance", dist).drop("_raw", "_features")


def sensor_profile_clusters(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Sensors grouped by the shape of their readings into at most ``k`` clusters."""
    profiles = sensor_profiles(S.readings(spark, folder, "skip")).cache()
    n = profiles.count()
    out = cluster_profiles(profiles, max(1, min(k, n)))
    return out.select("id", F.col("cluster").cast("int").alias("cluster"), "readings", *PROFILE_FEATURES,
                      "distance")


def order_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per kept order of a user: its context and, when settled, whether the next
    event was a pay (``label``); ``open`` orders have no next event yet."""
    kept = B.kept_events(spark, folder, B.time_bounds(spark, folder)).where(F.col("userid").isNotNull())
    bounds = B.event_time_bounds(spark, folder)
    from tidepool.operators.ordering import bucket_of, neighbour_in_order
    staged = kept.withColumn("_b", bucket_of(F.col("time"), bounds))
    both = neighbour_in_order(staged, ["userid"], ["time", *B.TIE_COLS], "_b", ["time", "behave"], "previous")
    both = neighbour_in_order(both, ["userid"], ["time", *B.TIE_COLS], "_b", ["time", "behave"], "next")
    orders = both.where(F.col("behave") == B.START_KIND)
    ts = F.timestamp_millis("time")
    return orders.select(
        "userid", F.col("time").alias("start_time"),
        F.when(F.col("prev_time").isNull(), F.lit("none"))
        .otherwise(F.concat(F.lit("kind:"), F.coalesce(F.col("prev_behave"), F.lit("null")))).alias("prev_kind"),
        F.log1p(F.greatest(F.coalesce(F.col("time") - F.col("prev_time"), F.lit(0)), F.lit(0)) / 1000.0)
        .alias("log_gap_s"),
        F.hour(ts).cast("double").alias("hour"), F.dayofweek(ts).cast("double").alias("weekday"),
        F.col("next_time").isNull().alias("open"),
        F.coalesce(F.col("next_behave") == B.NEXT_KIND, F.lit(False)).cast("double").alias("label"))


def with_user_rate(rows: DataFrame, train: DataFrame, prior_weight: float = 5.0, trained_on: bool = False) -> DataFrame:
    """Adds ``user_rate``: the user's share of paid orders in the training window,
    shrunk towards the overall share by ``prior_weight`` pseudo-orders (users
    unseen in training get the overall share). Computed from training rows only.
    With ``trained_on``, ``rows`` are those of ``train``, and each leaves its own label out."""
    overall = train.agg(F.avg("label").alias("_p"))
    per_user = train.groupBy("userid").agg(F.sum("label").alias("_paid"), F.count(F.lit(1)).alias("_n"))
    p = overall.first()["_p"] or 0.0
    own, one = (F.col("label"), 1) if trained_on else (F.lit(0.0), 0)
    rate = (F.coalesce(F.col("_paid"), F.lit(0.0)) - own + F.lit(prior_weight * p)) / (
        F.coalesce(F.col("_n"), F.lit(0)) - one + F.lit(prior_weight))
    return rows.join(per_user, "userid", "left").withColumn("user_rate", rate).drop("_paid", "_n")


def propensity_model(train: DataFrame):
    stages = [StringIndexer(inputCol="prev_kind", outputCol="_kind_ix", handleInvalid="keep"),
              OneHotEncoder(inputCols=["_kind_ix"], outputCols=["_kind_vec"], handleInvalid="keep"),
              VectorAssembler(inputCols=["_kind_vec", "log_gap_s", "hour", "weekday", "user_rate"],
                              outputCol="_features"),
              LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01)]
    return Pipeline(stages=stages).fit(train)


def order_pay_propensity(spark: SparkSession, folder: str, holdout_share: float = 0.2) -> DataFrame:
    """Probability that each open order is immediately followed by the user's pay.

    The model is a logistic regression on the order's context, trained on
    settled orders before a time cut; the later settled orders are held out and
    their area under the ROC curve is reported on every row as ``holdout_auc``."""
    f = order_features(spark, folder).cache()
    settled = f.where(~F.col("open"))
    cut = settled.approxQuantile("start_time", [1.0 - holdout_share], 0.001)
    cut_time = cut[0] if cut else 0
    train_rows = settled.where(F.col("start_time") <= cut_time)
    train = with_user_rate(train_rows, train_rows, trained_on=True)
    test = with_user_rate(settled.where(F.col("start_time") > cut_time), train_rows)
    model = propensity_model(train)
    auc = None
    if test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
            model.transform(test))
    scored = model.transform(with_user_rate(f.where(F.col("open")), train_rows))
    return scored.select("userid", "start_time", "prev_kind",
                         vector_to_array("probability")[1].alias("pay_probability"),
                         F.lit(auc).cast("double").alias("holdout_auc"))
