"""Property tests: column functions and ordered-scan operators against plain-Python models."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.functions.strings import split_tokens, string_hash, utf16_length
from tidepool.operators.ordering import (bucket_of, neighbour_in_order, previous_max, running_sums,
                                         running_top2)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


# Java's Character.isWhitespace: controls 9-13 and 28-31, and the space, line and
# paragraph separators except the no-break spaces U+00A0, U+2007 and U+202F.
JAVA_WHITESPACE = set("\t\n\x0b\f\r\x1c\x1d\x1e\x1f \u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
                      "\u2008\u2009\u200a\u2028\u2029\u205f\u3000")


def java_hash(s: str, factor: int) -> int:
    if s is None or all(c in JAVA_WHITESPACE for c in s):
        return -1
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    v = (h * factor) & 0xFFFFFFFF
    return v - (1 << 32) if v >= (1 << 31) else v


def java_split(s: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split("_")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


texts = st.text(alphabet=st.sampled_from(["a", "B", "_", " ", "\t", "\u4e2d", "\U0001F600", "\u3000", "\u00a0"]),
                max_size=8)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=40), st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1))
def test_string_functions_match_java_rules(spark, values, factor):
    df = spark.createDataFrame([(v,) for v in values], "s STRING")
    rows = df.select("s", string_hash("s", factor).alias("h"), split_tokens("s").alias("t"),
                     utf16_length("s").alias("n")).collect()
    for r in rows:
        assert r.h == java_hash(r.s, factor), r.s
        assert r.t == java_split(r.s), r.s
        assert r.n == len(r.s.encode("utf-16-be")) // 2


rows_strategy = st.lists(st.tuples(st.sampled_from(["u1", "u2", "hot"]), st.integers(0, 50),
                                   st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))),
                         min_size=1, max_size=60)


def _frame(spark, rows):
    data = [(g, t, i, v) for i, (g, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g STRING, t BIGINT, i BIGINT, v DOUBLE")
    # a few uneven buckets cut on t, as quantile bounds would
    return df.withColumn("b", bucket_of(F.col("t"), [10.0, 11.0, 30.0]))


def _two(values):
    return (values + [None, None])[:2]


def _ordered(rows):
    return sorted(((g, t, i, v) for i, (g, t, v) in enumerate(rows)), key=lambda r: (r[1], r[2]))


@SETTINGS
@given(rows_strategy)
def test_next_and_previous_match_a_sorted_scan(spark, rows):
    df = _frame(spark, rows)
    nxt = {r.i: r.next_i for r in neighbour_in_order(df, ["g"], ["t", "i"], "b", ["i"], "next").collect()}
    prv = {r.i: r.prev_i for r in neighbour_in_order(df, ["g"], ["t", "i"], "b", ["i"], "previous").collect()}
    unkeyed = {r.i: r.next_i for r in neighbour_in_order(df, [], ["t", "i"], "b", ["i"], "next").collect()}
    for g in {r[0] for r in rows}:
        seq = [r[2] for r in _ordered(rows) if r[0] == g]
        for a, b in zip(seq, seq[1:]):
            assert nxt[a] == b and prv[b] == a
        assert nxt[seq[-1]] is None and prv[seq[0]] is None
    whole = [r[2] for r in _ordered(rows)]
    for a, b in zip(whole, whole[1:]):
        assert unkeyed[a] == b


@SETTINGS
@given(rows_strategy)
def test_previous_max_matches_a_running_max(spark, rows):
    df = _frame(spark, rows)
    got = {r.i: r.m for r in previous_max(df, "v", ["t", "i"], "b", "m").collect()}
    best = None
    for g, t, i, v in _ordered(rows):
        assert got[i] == best
        if v is not None:
            best = v if best is None else max(best, v)


@SETTINGS
@given(rows_strategy)
def test_running_top2_and_sums_match_a_scan(spark, rows):
    df = _frame(spark, rows).withColumn("w", F.lit(1).cast("bigint"))
    top = {r.i: (r.f, r.s, r.bf, r.bs) for r in running_top2(df, ["g"], ["t", "i"], "b", "v", "f", "s", "bf", "bs")
           .collect()}
    sums = {r.i: r.n for r in running_sums(df, ["g"], ["t", "i"], "b", {"n": F.col("w")}).collect()}
    for g in {r[0] for r in rows}:
        seen = []
        group_rows = [r for r in _ordered(rows) if r[0] == g]
        position = {r[2]: k + 1 for k, r in enumerate(group_rows)}
        for _, t, i, v in group_rows:
            before = sorted(seen, reverse=True)
            if v is not None:
                seen.append(v)
            now = sorted(seen, reverse=True)
            assert top[i] == (*_two(now), *_two(before))
            assert sums[i] == position[i]
