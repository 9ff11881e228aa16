
from tidepool.plans import behaviour as B
from tidepool.plans import models as M
from tests.compare import duckdb_rows


def test_clusters_cover_every_sensor_once_and_repeat(spark, sf001):
    a = M.sensor_profile_clusters(spark, sf001, k=3)
    rows = a.collect()
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids))
    assert {r.cluster for r in rows} <= {0, 1, 2}
    assert all(r.distance >= 0 for r in rows)
    b = {r.id: r.cluster for r in M.sensor_profile_clusters(spark, sf001, k=3).collect()}
    assert b == {r.id: r.cluster for r in rows}


def test_propensity_scores_exactly_the_open_orders(spark, sf001):
    got = M.order_pay_propensity(spark, sf001)
    rows = got.collect()
    assert all(0.0 <= r.pay_probability <= 1.0 for r in rows)
    _, want = duckdb_rows(sf001, B._DUCK_EVENTS + "SELECT userid, \"time\" FROM per_user "
                                                  "WHERE behave = 'order' AND next_time IS NULL")
    assert sorted((r.userid, r.start_time) for r in rows) == sorted(want)
    auc = {r.holdout_auc for r in rows}
    assert len(auc) <= 1 and all(x is None or 0.0 <= x <= 1.0 for x in auc)


def test_user_rate_in_training_leaves_the_own_label_out(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 0.0), ("b", 1.0), ("b", 0.0)], "userid string, label double")
    rates = {(r.userid, r.label): r.user_rate for r in M.with_user_rate(rows, rows, prior_weight=1.0, trained_on=True).collect()}
    assert rates == {("a", 1.0): 0.25, ("a", 0.0): 0.75, ("b", 1.0): 0.25, ("b", 0.0): 0.75}
