import math

import pytest
from pyspark.sql import functions as F

from tidepool.operators.means import order_free_sum, safe_mean
from tidepool.operators.topk import pooled_top_k
from tidepool.plans import behaviour as B
from tidepool.plans import products as P
from tidepool.plans import sensors as S
from tests.compare import assert_same_rows

CASES = [
    (S.sensor_hourly_partials, S.SENSOR_HOURLY_PARTIALS_SQL),
    (P.product_late_rows, P.PRODUCT_LATE_ROWS_SQL),
    (B.behaviour_kind_quality, B.BEHAVIOUR_KIND_QUALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_brute_force(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), path, sql)


def test_partials_round_trip_to_direct_results(spark, sf001):
    parts = S.sensor_hourly_partials(spark, sf001)
    means = parts.groupBy("sensor_id").agg(
        safe_mean(order_free_sum(F.col("temp_sum")), F.sum("temp_count")).alias("m"))
    direct = {r.id: r.avg for r in S.sensor_mean_final(spark, sf001).collect()}
    for r in means.collect():
        d = direct[r.sensor_id]
        assert (math.isnan(d) and math.isnan(r.m)) or math.isclose(d, r.m, rel_tol=1e-9)
    merged = pooled_top_k(parts, ["sensor_id"], ["top_first", "top_second"], 2, True)
    want = S.sensor_top2_final(spark, sf001)
    assert merged.exceptAll(want.withColumnRenamed("id", "sensor_id")).count() == 0
    assert want.count() == merged.count()
