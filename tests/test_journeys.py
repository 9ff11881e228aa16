"""Sessions, funnels, heat episodes, replays and hour completion against brute-force statements."""

import pytest
from pyspark.sql import functions as F

from tidepool.plans import checkpoints, ingest, sensors, visits
from tests.compare import assert_same_rows

CASES = [
    (visits.behaviour_sessions, visits.BEHAVIOUR_SESSIONS_SQL),
    (visits.purchase_funnel_daily, visits.PURCHASE_FUNNEL_DAILY_SQL),
    (sensors.sensor_heat_episodes, sensors.SENSOR_HEAT_EPISODES_SQL),
    (checkpoints.checkpoint_replay_records, checkpoints.CHECKPOINT_REPLAY_RECORDS_SQL),
    (ingest.product_hour_completion, ingest.PRODUCT_HOUR_COMPLETION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_brute_force(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), path, sql)


def test_every_record_is_accounted_for(spark, sf0001):
    found = ingest.product_ingest_reconciliation(spark, sf0001)
    assert assert_same_rows(found, sf0001, ingest.PRODUCT_INGEST_RECONCILIATION_SQL) == 12


def test_lost_and_repeated_records_show(spark):
    ids = "topic string, partition int, offset long"
    sent = spark.createDataFrame([("t", 0, i) for i in (1, 1, 2, 3, 4)] + [("t", 1, 1)], ids)
    landed = spark.createDataFrame([("t", 0, 1), ("t", 0, 1), ("t", 0, 2)], ids)
    quarantined = spark.createDataFrame([("t", 0, 2), ("t", 1, 1)], ids)
    assert sorted(map(tuple, ingest.reconcile(sent, landed, quarantined).collect())) == [("t", 0, 4, 2, 1, 2, 2), ("t", 1, 1, 0, 1, 0, 0)]


def test_one_busy_user_is_summed_up_before_events_are_ordered(spark):
    # made-up events of one user: a session of a million milliseconds, a gap, and an unpaid order
    events = spark.range(1000).selectExpr("'u' userid", "id * 1000 time", "IF(id = 5, 'order', IF(id = 9, 'pay', NULL)) behave")
    events = events.union(spark.createDataFrame([("u", 2_799_000, "view"), ("u", 4_599_001, "order"), (None, 1, "x"), ("u", None, "x")], "userid string, time long, behave string"))
    assert sorted(map(tuple, visits.sessions(events).collect())) == [
        ("u", 0, 2_799_000, 1001, 1, 1, False), ("u", 4_599_001, 4_599_001, 1, 1, 0, True)]


@pytest.mark.parametrize("times,steps", [((1, 2, 3, 4), 4), ((1, 1, 2, 3), 1), ((5, 2, 3, 9), 1), ((1, 70_000, 60_000, 80_000), 2), ((1, 2, 2, 3), 2)])
def test_steps_need_strictly_later_times(spark, times, steps):
    events = [("u", t, kind) for t, kind in zip(times, visits.FUNNEL)] + [("u", 40, "other")]
    assert visits.funnel(spark.createDataFrame(events, "userid string, time long, behave string")).first().steps == steps


def test_log_is_cut_into_more_files_as_it_grows(spark, tmp_path):
    log = spark.range(0, 4000, 1, 8).selectExpr("int(id % 5) partition", "id offset")
    assert ingest.write_steps(log, 4, f"{tmp_path}/log") == 2
    for step in range(4):
        written = spark.read.parquet(f"{tmp_path}/log/step={step}")
        sizes = [r["count"] for r in written.groupBy(F.input_file_name()).count().collect()]
        assert len(sizes) == 2 and max(sizes) < 1.5 * min(sizes)
        assert written.exceptAll(log.where(f"partition % 4 = {step}")).isEmpty() and written.count() == log.where(f"partition % 4 = {step}").count()
