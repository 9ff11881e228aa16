"""Settled orders, scored orders, sensor levels and outliers against plain versions."""

import math
import random

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tidepool.plans import levels, orders

EVENTS = "userid string, behave string, time long, timestamp long, topic string, partition int, offset long"


@pytest.fixture(scope="module")
def events():
    """Made-up events of three users, with ties in time and unknown kinds."""
    rng = random.Random(3)
    kinds = ["order", "order", "pay", "pay", "cart", "refund", None]
    return [(rng.choice("aab"), rng.choice(kinds), rng.randrange(900), rng.randrange(3), "t", i % 2, i) for i in range(1500)] + [("c", "pay", 1, 1, "t", 0, 9999)]


def by_user(events):
    for user in "abc":
        yield [e for e in sorted(events, key=lambda e: e[2:]) if e[0] == user]


def test_payments_settle_the_oldest_open_order(spark, events):
    want = {}
    for own in by_user(events):
        still = []
        for user, kind, time, _, *record in own:
            if kind == "order":
                want[tuple(record)] = [user, time, None, len(still)]
                still.append(tuple(record))
            elif kind == "pay" and still:
                want[still.pop(0)][2] = time
    rows = orders.settlements(spark.createDataFrame(events, EVENTS)).collect()
    assert {tuple(r[:3]): [*r[3:]] for r in rows} == want and len(rows) == len(want)
    assert orders.settlements(spark.createDataFrame([], EVENTS)).count() == 0


def test_orders_see_only_what_came_before(spark, events):
    want = {}
    for own in by_user(events):
        seen = paid_before = 0
        for i, (user, kind, time, _, *record) in enumerate(own):
            if kind == "order":
                paid = own[i + 1][1] == "pay" if i + 1 < len(own) else None
                want[tuple(record)] = (user, time, seen, paid_before, i > 0 and own[i - 1][1] == "cart", time - own[i - 1][2] if i else None, paid)
                seen, paid_before = seen + 1, paid_before + bool(paid)
    rows = orders.order_context(spark.createDataFrame(events, EVENTS)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == want and len(rows) == len(want)


def test_scores_tell_later_paid_orders_from_unpaid_ones(spark, sf001, odd):
    scored = orders.order_pay_propensity_features(spark, sf001).cache()
    count, share, area = orders.held_out_quality(scored)
    assert count > 100 and 0 < share < 1 and area >= 0.7
    assert scored.where("score IS NULL OR NOT score BETWEEN 0 AND 1").count() == 0
    small = orders.order_pay_propensity_features(spark, odd)
    assert small.where("score IS NULL").count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_outliers_match_a_plain_window(spark, request, folder, monkeypatch):
    monkeypatch.setattr(levels, "STRETCH", 30)
    path = request.getfixturevalue(folder)
    assert_same_rows(levels.sensor_outliers(spark, path), path, levels.SENSOR_OUTLIERS_SQL)


def plain_clusters(rows, k):
    rows = sorted(rows, key=lambda r: (r[3], r[2], r[4], r[0]))
    centres = [rows[math.ceil((2 * j - 1) * len(rows) / (2 * k)) - 1][2:] for j in range(1, k + 1)]
    before = None
    while True:
        now = [min(range(k), key=lambda j: (sum((a - b) ** 2 for a, b in zip(r[2:], centres[j])), j)) for r in rows]
        if now == before:
            return {r[0]: (*r[1:], j + 1) for r, j in zip(rows, now)}
        own = [[r[2:] for r, c in zip(rows, now) if c == j] for j in range(k)]
        centres = [[math.fsum(x) / len(some) for x in zip(*some)] if some else c for some, c in zip(own, centres)]
        before = now


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_levels_and_clusters_match_a_plain_version(spark, request, folder):
    path = request.getfixturevalue(folder)
    _, found = duckdb_rows(path, levels._DUCK_READINGS + "SELECT id, list_sort(list(temp)) FROM readings WHERE isfinite(temp) GROUP BY id")
    profiles = [(name, len(t), *(t[-(-len(t) * p // 100) - 1] for p in (10, 50, 90))) for name, t in found]
    rows = levels.sensor_profile_clusters_features(spark, path).collect()
    assert {r.id: tuple(r[1:]) for r in rows} == plain_clusters(profiles, 4) and len(rows) == len(profiles)


def test_no_readings_give_no_clusters(spark):
    none = spark.createDataFrame([("a", 1, math.nan)], "id string, ts long, temp double")
    assert levels.level_clusters(levels.sensor_levels(none)).count() == levels.outliers(none).count() == 0
