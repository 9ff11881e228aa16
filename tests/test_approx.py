"""Approximate queries stay within their stated error bounds of exact answers."""

import math

from tidepool.plans import behaviour as B
from tidepool.plans import sensors as S
from tests.compare import duckdb_rows


def _rank_ok(value, ordered, q):
    n = len(ordered)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


def test_sensor_quantiles_within_rank_bound(spark, sf001):
    got = {r.id: r for r in S.sensor_temp_quantiles_approx(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, S._DUCK_READINGS + "SELECT id, list_sort(list(temp)) FROM readings "
                                                    "WHERE NOT isnan(temp) GROUP BY id")
    assert set(got) == {r[0] for r in rows}
    for sid, temps in rows:
        g = got[sid]
        assert g.n == len(temps)
        assert _rank_ok(g.p50, temps, 0.5) and _rank_ok(g.p95, temps, 0.95), sid


def test_latency_quantiles_within_rank_bound(spark, sf001):
    got = {r.day: r for r in B.order_pay_latency_quantiles_approx(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, B._DUCK_EVENTS + """
        SELECT strftime(make_timestamp("time" * 1000), '%Y-%m-%d') AS day, list_sort(list(next_time - "time"))
        FROM per_user WHERE behave = 'order' AND next_behave = 'pay' GROUP BY 1""")
    assert set(got) == {r[0] for r in rows}
    for day, delays in rows:
        g = got[day]
        assert g.matches == len(delays)
        assert _rank_ok(g.p50_ms, delays, 0.5) and _rank_ok(g.p95_ms, delays, 0.95), day


def test_distinct_users_within_bound(spark, sf001):
    got = {r.day: r.estimate for r in B.behaviour_distinct_users_daily_approx(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, B._DUCK_EVENTS + """
        SELECT strftime(make_timestamp("time" * 1000), '%Y-%m-%d'), count(DISTINCT userid)
        FROM timed WHERE userid IS NOT NULL GROUP BY 1""")
    exact = dict(rows)
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= (2 if n < 40 else 0.05 * n), (day, got[day], n)
