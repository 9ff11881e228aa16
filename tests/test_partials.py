import pytest
from pyspark.sql import functions as F

from tidepool.operators.means import order_free_sum
from tidepool.plans import partials as P
from tests.compare import assert_same_rows

CASES = [
    (P.mean_partials_rollup, P.MEAN_PARTIALS_ROLLUP_SQL),
    (P.top2_partials_rollup, P.TOP2_PARTIALS_ROLLUP_SQL),
    (P.sensor_daily_rollup, P.SENSOR_DAILY_ROLLUP_SQL),
    (P.mean_over_change_feed, P.MEAN_OVER_CHANGE_FEED_SQL),
    (P.change_feed_mean_changelog, P.CHANGE_FEED_MEAN_CHANGELOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_brute_force(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), path, sql)


def test_sums_of_tiny_and_large_values_are_whole(spark):
    rows = [("tiny", 1e-13), ("tiny", 2e-13), ("mixed", 5e-14), ("mixed", 35.8), ("mixed", -35.8), ("large", 1e17), ("large", 0.5), ("large", -1e17)]
    got = {r.k: r.total for r in spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(order_free_sum(F.col("v")).alias("total")).collect()}
    assert got == pytest.approx({"tiny": 3e-13, "mixed": 5e-14, "large": 0.5}, rel=1e-12)
