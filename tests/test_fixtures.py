"""Small hand-built inputs with known answers, including odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from tidepool.functions.strings import (register_string_functions, split_tokens, string_hash,
                                        utf16_length)
from tidepool.operators.means import order_free_sum, safe_mean
from tidepool.operators.topk import top_k
from tidepool.plans import sensors as S
from tidepool.plans.names import classify
from tidepool.sources import sensor_text

# Seven sample readings with known means, tops and changelogs.
SENSOR_LINES = [
    "sensor_1,1547718199,35.8", "sensor_6,1547718201,15.4", "sensor_7,1547718202,6.7",
    "sensor_10,1547718205,38.1", "sensor_1,1547718207,36.3", "sensor_1,1547718209,32.8",
    "sensor_1,1547718212,37.1",
]


def lines_df(spark, values):
    return spark.createDataFrame([("sensor.txt", i + 1, v) for i, v in enumerate(values)],
                                 "file STRING, line_no BIGINT, value STRING")


def test_hash_matches_java_for_sample_and_edge_cases(spark):
    # ids made up for this test, with blanks, emoji and ideographs
    cases = [("sensor_1", 470860948, -2034488560), ("sensor_6", 470861103, -2034488500),
             ("sensor_7", 470861134, -2034488488), ("sensor_10", 1711788988, 1355364656),
             (None, -1, -1), ("", -1, -1), ("\t\n", -1, -1), ("　", -1, -1),
             (" ", 4960, None), ("a\U0001F600", 57849596, None), ("中文", 20038214, None),
             ("Aa", 65472, None), ("BB", 65472, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "s STRING")
    got = df.select(string_hash("s", 31).alias("h31"), string_hash("s", 12).alias("h12")).collect()
    for (s, h31, h12), row in zip(cases, got):
        assert row.h31 == h31, s
        if h12 is not None:
            assert row.h12 == h12, s


def test_hash_column_registered_and_sql_agree(spark):
    register_string_functions(spark, hash_factor=31)
    r = sensor_text.decode(lines_df(spark, SENSOR_LINES + [" ,1,2", "a😀_b,3,4"]), "skip")
    r.createOrReplaceTempView("sensor")
    column = r.select("id", "ts", string_hash("id", 31).alias("hash"))
    sql = spark.sql("SELECT id, ts, string_hash(id) AS hash FROM sensor")
    named = r.select("id", "ts", F.call_function("string_hash", F.col("id"), F.lit(31)).alias("hash"))
    assert column.exceptAll(sql).count() == 0 and sql.exceptAll(column).count() == 0
    assert column.exceptAll(named).count() == 0 and named.exceptAll(column).count() == 0


def test_split_tokens_follow_java_split(spark):
    cases = [("a_b__", ["a", "b"]), ("_a", ["", "a"]), ("a__b", ["a", "", "b"]), ("", [""]), ("___", []),
             ("sensor_1", ["sensor", "1"])]
    df = spark.createDataFrame([(c[0],) for c in cases], "s STRING")
    got = [r.t for r in df.select(split_tokens("s").alias("t")).collect()]
    assert got == [c[1] for c in cases]
    assert spark.createDataFrame([("a\U0001F600",)], "s STRING").select(utf16_length("s")).first()[0] == 3


def test_lateral_join_gives_fourteen_rows_and_sql_agrees(spark):
    register_string_functions(spark)
    r = sensor_text.decode(lines_df(spark, SENSOR_LINES), "fail")
    tokens = S.id_tokens(r)
    assert tokens.count() == 14
    assert tokens.where("word = 'sensor'").select("length").distinct().first()[0] == 6
    r.createOrReplaceTempView("sensor")
    sql = spark.sql("SELECT s.id, s.ts, t.word, t.length FROM sensor s, LATERAL id_tokens(s.id) t")
    assert sql.exceptAll(tokens).count() == 0 and tokens.exceptAll(sql).count() == 0


def test_sample_means_and_top2(spark):
    r = sensor_text.decode(lines_df(spark, SENSOR_LINES), "fail")
    means = {x.id: x.m for x in r.groupBy("id").agg(F.avg("temp").alias("m")).collect()}
    assert math.isclose(means["sensor_1"], 35.5)
    top = {(x.id, x.rank): x.v for x in top_k(r, ["id"], "temp", 2, True).collect()}
    assert top == {("sensor_1", 1): 37.1, ("sensor_1", 2): 36.3, ("sensor_6", 1): 15.4, ("sensor_7", 1): 6.7,
                   ("sensor_10", 1): 38.1}


def test_sample_changelogs(spark):
    r = sensor_text.decode(lines_df(spark, SENSOR_LINES), "fail")
    mean_log = S.mean_changelog(r).orderBy("line_no", "is_add").collect()
    assert len(mean_log) == 10
    s1 = [(x.is_add, round(x.avg, 4)) for x in mean_log if x.id == "sensor_1"]
    assert s1 == [(True, 35.8), (False, 35.8), (True, 36.05), (False, 36.05), (True, 34.9667),
                  (False, 34.9667), (True, 35.5)]
    top_log = S.top2_changelog(r)
    assert top_log.count() == 15
    last = top_log.where("line_no = 7").orderBy(F.col("is_add"), "rank").collect()
    assert [(x.is_add, x.rank, x.v) for x in last] == [(False, 1, 36.3), (False, 2, 35.8), (True, 1, 37.1),
                                                       (True, 2, 36.3)]


def test_top_k_ties_and_positive_only(spark):
    df = spark.createDataFrame([("k", 5.0), ("k", 5.0), ("k", 3.0), ("n", -1.0), ("n", 0.0), ("n", float("nan")),
                                ("n", None)], "id STRING, v DOUBLE")
    got = {(x.id, x.rank): x.v for x in top_k(df, ["id"], "v", 2).collect()}
    assert got == {("k", 1): 5.0, ("k", 2): 5.0, ("n", 1): 0.0, ("n", 2): -1.0}
    assert top_k(df.where("id = 'n'"), ["id"], "v", 2, positive_only=True).count() == 0


def test_unchanged_mean_emits_once(spark):
    r = sensor_text.decode(lines_df(spark, ["a,1,4", "a,2,4"]), "fail")
    assert [(x.is_add, x.avg) for x in S.mean_changelog(r).collect()] == [(True, 4.0)]


def test_retracting_mean(spark):
    df = spark.createDataFrame([(1, "s", 4.0, True), (2, "s", 6.0, True), (3, "s", 4.0, False)],
                               "seq INT, sensor_id STRING, temp DOUBLE, is_add BOOLEAN")
    sign = F.when(F.col("is_add"), 1).otherwise(-1)

    def mean_of(d):
        return d.groupBy("sensor_id").agg(safe_mean(order_free_sum(F.col("temp") * sign), F.sum(sign)).alias("m"))
    assert mean_of(df).first().m == 6.0
    more = df.unionByName(spark.createDataFrame([(4, "s", 6.0, False)], df.schema))
    assert mean_of(more).first().m is None


def test_delimited_decode_rules(spark):
    # lines made up for this test, several deliberately malformed
    df = lines_df(spark, ["a,1,2.5,extra", "a,1", "a,x,2.5", "b,-3, 1e3 ", "c,4,NaN", "d,5,1.5d"])
    got = {x.line_no: (x.id, x.ts, x.temp, x.reason) for x in sensor_text.classify(df).collect()}
    assert got[1][:3] == ("a", 1, 2.5)
    assert got[2][3] == "too_few_fields" and got[3][3] == "bad_ts"
    assert got[4][:3] == ("b", -3, 1000.0)
    assert math.isnan(got[5][2])
    assert got[6][3] == "bad_temp"
    with pytest.raises(Exception, match="undecodable sensor line"):
        sensor_text.decode(df, "fail").collect()


def test_strict_and_lenient_json(spark):
    # payloads made up for this test; '{bad' is deliberately truncated
    payloads = ['{"id":1,"name":"a"}', '{"id":"2","name":3}', '{"name":"d"}', '{}', '{"id":"x","name":"c"}',
                '{bad', None]
    df = spark.createDataFrame([(p.encode() if p is not None else None, "t", 0, i) for i, p in enumerate(payloads)],
                               "value BINARY, topic STRING, partition INT, offset BIGINT")
    got = [(x.id, x.name, x.reason) for x in classify(df).orderBy("offset").collect()]
    assert got == [(1, "a", None), (2, "3", None), (None, "d", None), (None, None, None),
                   (None, "c", "bad_id"), (None, None, "not_an_object"), (None, None, "null_value")]
