"""What becomes of each user's orders: which payment settles them, and how likely one is paid at once.

Both jobs scan a user's events in order of time. The scans run over balanced stretches of
time and pass on what earlier stretches add up to, so a user with a third of all events is
no single task's work.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.ordering import neighbour_in_order, quantile_bucket, running_sums, running_top2
from tidepool.plans.behaviour import RECORD_COLS, decode
from tidepool.sinks.targets import own_table
from tidepool.sources.topics import read_records

RECORD = ["topic", "partition", "offset"]
ORDER = ["time", "timestamp", *RECORD]
FIRST_HELD_OUT = datetime(2024, 5, 22, tzinfo=timezone.utc)


def user_events(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Events of a topic with a user and a time, each record once, late ones included.

    They are stored, because every scan reads them again.
    """
    events = decode(read_records(spark, folder, table, columns=RECORD_COLS))
    known = events.where(F.col("userid").isNotNull() & F.col("time").isNotNull())
    return own_table(known.select("userid", "behave", *ORDER), "events")


def _one_if(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0).cast("bigint")


def settlements(events: DataFrame) -> DataFrame:
    """Each order of ``events`` (userid, behave and the columns of ``ORDER``) with the payment that settles it.

    A payment settles the user's oldest open order, or nothing if none is open. So a user's
    n-th order belongs to the n-th payment that was of use. The largest lead that payments
    ever had over orders is the number of those that were of no use.
    """
    scan = ["userid"], ORDER, "bucket"
    placed = events.withColumn("bucket", quantile_bucket(events, "time"))
    counted = running_sums(placed, *scan, {"orders": _one_if(F.col("behave") == "order"), "pays": _one_if(F.col("behave") == "pay")})
    led = running_top2(counted.withColumn("lead", F.col("pays") - F.col("orders")), *scan, "lead",
                       "most", "second", "most_before", "second_before")
    unused, unused_before = (F.greatest(F.lit(0), F.col(c)) for c in ("most", "most_before"))
    used = F.col("pays") - unused
    is_order = F.col("behave") == "order"
    order = F.struct(*RECORD, F.col("time").alias("order_time"), (F.col("orders") - 1 - used).alias("open_before"))
    both = led.where(is_order | (F.col("behave") == "pay") & (unused == unused_before))
    pairs = both.groupBy("userid", F.when(is_order, F.col("orders")).otherwise(used).alias("number")).agg(
        F.max(F.when(is_order, order)).alias("order"), F.max(F.when(~is_order, F.col("time"))).alias("paid_time"))
    return pairs.select(*[f"order.{c}" for c in RECORD], "userid", "order.order_time", "paid_time", "order.open_before")


def order_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with the time of the payment that settles it, oldest order first, and the orders open before it."""
    return settlements(user_events(spark, folder, "behaviour_records"))


def order_context(events: DataFrame) -> DataFrame:
    """Each order of ``events`` with what its user did before it, and ``paid``: whether a payment follows directly."""
    scan = ["userid"], ORDER, "bucket"
    placed = events.withColumn("bucket", quantile_bucket(events, "time"))
    near = neighbour_in_order(placed, *scan, ["time", "behave"], "previous")
    near = neighbour_in_order(near, *scan, ["time", "behave"], "next")
    is_order = F.col("behave") == "order"
    paid = F.when(F.col("next_time").isNotNull(), F.coalesce(F.col("next_behave") == "pay", F.lit(False)))
    counted = running_sums(near.withColumn("paid", paid), *scan, {"orders": _one_if(is_order), "paid_orders": _one_if(is_order & F.col("paid"))})
    return counted.where(is_order).select(
        *RECORD, "userid", "time", (F.col("orders") - 1).alias("earlier_orders"),
        (F.col("paid_orders") - _one_if(F.col("paid"))).alias("earlier_paid"),
        F.coalesce(F.col("prev_behave") == "cart", F.lit(False)).alias("after_cart"),
        (F.col("time") - F.col("prev_time")).alias("gap_ms"), "paid")


def with_score(orders: DataFrame) -> DataFrame:
    """Adds ``score``, the chance that an order is paid at once, learned by a logistic regression.

    It learns from orders with ``held_out`` false and ``paid`` known. Where those are all
    alike, the score is their share of paid orders, and 0.5 where there are none.
    """
    share = (F.col("earlier_paid") + 1) / (F.col("earlier_orders") + 2)
    facts = {"habit": F.log(share / (1 - share)), "cart": F.col("after_cart").cast("double"), "first": F.col("gap_ms").isNull().cast("double"),
             "wait": F.log1p(F.coalesce(F.greatest("gap_ms", F.lit(0)), F.lit(0)) / 1000)}
    described = orders.withColumns({f"_{name}": fact for name, fact in facts.items()})
    known = described.where(~F.col("held_out") & F.col("paid").isNotNull()).withColumn("_label", F.col("paid").cast("double"))
    paid = known.agg(F.avg("_label")).first()[0]
    if paid is None or paid in (0.0, 1.0):
        return orders.withColumn("score", F.lit(0.5 if paid is None else paid))
    model = Pipeline(stages=[VectorAssembler(inputCols=[f"_{name}" for name in facts], outputCol="_facts"), LogisticRegression(
        featuresCol="_facts", labelCol="_label", probabilityCol="_chance", rawPredictionCol="_raw", predictionCol="_guess", regParam=0.001)]).fit(known)
    return model.transform(described).select(*orders.columns, vector_to_array("_chance")[1].alias("score"))


def held_out_quality(scored: DataFrame) -> tuple[int, float | None, float | None]:
    """Held-out orders with a known outcome, the share of them that was paid, and the area under the ROC curve of their scores."""
    rows = scored.where(F.col("held_out") & F.col("paid").isNotNull()).select("score", F.col("paid").cast("double").alias("label"))
    count, share = rows.agg(F.count("*"), F.avg("label")).first()
    if share is None or share in (0.0, 1.0):
        return count, share, None
    return count, share, BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(rows)


def order_pay_propensity_features(spark: SparkSession, folder: str, first_held_out: datetime = FIRST_HELD_OUT) -> DataFrame:
    """Every order with its user's history, the learned chance that it is paid at once, and whether it was.

    Orders from ``first_held_out`` on are kept from the model. Their area under the ROC curve is logged beside the share of paid orders.
    """
    orders = own_table(order_context(user_events(spark, folder, "order_history_records"))
                       .withColumn("held_out", F.col("time") >= int(first_held_out.timestamp() * 1000)), "orders")
    scored = with_score(orders)
    logging.getLogger(__name__).info("held-out orders: %s, paid share: %s, area under the ROC curve: %s", *held_out_quality(scored))
    return scored
