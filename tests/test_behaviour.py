import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidepool.operators.ordering import bucket_of
from tidepool.plans import behaviour as B
from tests.compare import assert_same_rows

CASES = [
    (B.late_behaviour_drops, B.LATE_BEHAVIOUR_DROPS_SQL),
    (B.behaviour_decode_rejects, B.BEHAVIOUR_DECODE_REJECTS_SQL),
    (B.order_then_pay_alerts, B.ORDER_THEN_PAY_ALERTS_SQL),
    (B.order_pay_per_user, B.ORDER_PAY_PER_USER_SQL),
    (B.order_pay_timeouts, B.ORDER_PAY_TIMEOUTS_SQL),
    (B.order_then_pay_within, B.ORDER_THEN_PAY_WITHIN_SQL),
    (B.order_pay_conversion_daily, B.ORDER_PAY_CONVERSION_DAILY_SQL),
    (B.user_order_pay_summary, B.USER_ORDER_PAY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_brute_force(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), path, sql)


def test_replayed_topic_still_spreads_over_event_time_buckets(spark, sf001):
    folder = tempfile.mkdtemp()
    records = spark.read.parquet(os.path.join(sf001, f"{B.TABLE}.parquet"))
    # made up for this test: all record times lie a year after the events
    records.withColumn("timestamp", F.expr("timestamp + INTERVAL 365 DAYS")).write.parquet(f"{folder}/{B.TABLE}.parquet")
    bounds = B.event_time_bounds(spark, folder)
    sizes = [r["count"] for r in B.timed_events(spark, folder).groupBy(bucket_of(F.col("time"), bounds)).count().collect()]
    assert len(sizes) > 8 and max(sizes) < 4 * sum(sizes) / len(sizes)
