"""User-behaviour jobs: order-then-pay detection, late events, conversion.

Behaviour messages are JSON objects ``{"userid", "time", "behave"}`` with
``time`` in epoch milliseconds. Every job reads the topic dump once per
record id, keeps events with a usable time, drops events that arrive behind a
watermark 5 s (strictly 5001 ms) below the largest time seen, and orders the
rest by event time, then arrival (record timestamp, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import json as J
from tidepool.functions.time import utc_day_of_millis
from tidepool.operators.patterns import DISCARDED, MATCHED, TIMED_OUT, classify_starts, with_next_event
from tidepool.operators.watermark import is_late, with_watermark_before
from tidepool.operators.ordering import quantile_bounds
from tidepool.sinks.targets import own_table
from tidepool.sources.tables import read_table
from tidepool.sources.topics import ARRIVAL_ORDER, read_records

TABLE = "behaviour_records"
FIELDS = ["userid", "time", "behave"]
START_KIND = "order"
NEXT_KIND = "pay"
# Events at or below (largest time seen) - 5001 ms are late: a 5 s bound on disorder.
LATE_DELAY_MS = 5001
DEFAULT_WITHIN_MS = 21_600_000
# Text an alert appends to an order that timed out ("late, time is:"), followed by
# the deadline; downstream consumers match on it.
TIMEOUT_LABEL = "迟到，时间为："
TIE_COLS = ["timestamp", "partition", "offset"]
RECORD_COLS = ["value", "timestamp"]


def decode(records: DataFrame) -> DataFrame:
    """``(topic, partition, offset, timestamp, raw, is_object, userid, time, behave)`` per record."""
    staged = records.select("topic", "partition", "offset", "timestamp", J.payload_text(F.col("value")).alias("raw"))
    parsed = J.with_parsed(staged, F.col("raw"), FIELDS)
    doc = F.col("doc")
    obj = J.is_object(doc)
    return parsed.select(
        "topic", "partition", "offset", "timestamp", "raw",
        obj.alias("is_object"),
        F.when(obj, doc.getField("userid")).alias("userid"),
        F.when(obj, J.integer_field(doc.getField("time"), "bigint")).alias("time"),
        F.when(obj, doc.getField("behave")).alias("behave"),
    )


def timed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events with a time, one per record."""
    return decode(read_records(spark, folder, TABLE, columns=RECORD_COLS)).where(F.col("time").isNotNull())


def time_bounds(spark: SparkSession, folder: str, buckets: int | None = None) -> list[float]:
    """Bucket bounds of the arrival order in epoch milliseconds, sketched from the
    record timestamps; the sketch reads one Parquet column and parses no JSON."""
    ts = read_table(spark, folder, TABLE).select((F.unix_micros("timestamp") / 1000).alias("_ms"))
    return quantile_bounds(ts, "_ms", buckets)


def event_time_bounds(spark: SparkSession, folder: str, one_in: int = 16) -> list[float]:
    """Bucket bounds of the event-time order, from the payloads of one in ``one_in`` records.

    A replayed topic has record times far from its event times, so those cannot
    balance this order. Bounds never change a result."""
    some = F.pmod(F.xxhash64("partition", "offset"), F.lit(one_in)) == 0
    events = decode(read_table(spark, folder, TABLE).where(some))
    return quantile_bounds(events, "time", one_in=one_in)


def with_lateness(events: DataFrame, bounds: list[float] | None = None) -> DataFrame:
    """Adds ``watermark`` (as the event arrived) and ``late``."""
    staged = events.withColumn("_arrival_ms", F.unix_micros("timestamp") / 1000)
    out = with_watermark_before(staged, "time", ARRIVAL_ORDER, "_arrival_ms", LATE_DELAY_MS, "watermark",
                                bounds=bounds)
    return out.drop("_arrival_ms").withColumn("late", is_late("time", "watermark"))


def kept_events(spark: SparkSession, folder: str, bounds: list[float] | None = None) -> DataFrame:
    """Events that enter sequence detection: timed and not late."""
    return with_lateness(timed_events(spark, folder), bounds).where(~F.col("late")).drop("watermark", "late")


def render_event(userid: Column, time: Column, behave: Column) -> Column:
    """``(userid,time,behave)`` with NULL shown as ``null``."""
    def part(c):
        return F.coalesce(c.cast("string"), F.lit("null"))
    return F.concat(F.lit("("), part(userid), F.lit(","), part(time), F.lit(","), part(behave), F.lit(")"))


def _is(kind: str, col: str = "behave") -> Column:
    return F.coalesce(F.col(col) == F.lit(kind), F.lit(False))


def with_next(kept: DataFrame, keyed: bool, bounds: list[float] | None = None) -> DataFrame:
    """Kept events with ``next_userid``, ``next_time`` and ``next_behave``: the next
    kept event of the same user (keyed) or of the whole stream."""
    if keyed:
        kept = kept.where(F.col("userid").isNotNull())
    keys = ["userid"] if keyed else []
    return with_next_event(kept, keys, "time", TIE_COLS, ["userid", "time", "behave"], bounds=bounds)


def next_events(spark: SparkSession, folder: str, keyed: bool) -> DataFrame:
    """Kept events with their next kept event."""
    kept = kept_events(spark, folder, time_bounds(spark, folder))
    return with_next(kept, keyed, event_time_bounds(spark, folder))


# --- jobs -----------------------------------------------------------------

def late_behaviour_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Events the watermark drops as too late, with the watermark they missed, in a table of their own."""
    out = with_lateness(timed_events(spark, folder), time_bounds(spark, folder))
    return own_table(out.where(F.col("late")).select(
        "partition", "offset", "time", F.col("watermark").cast("bigint").alias("watermark")), "late_behaviour")


def behaviour_decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot enter sequence detection, with the first reason that applies, in a table of their own."""
    d = decode(read_records(spark, folder, TABLE, columns=RECORD_COLS))
    reason = (F.when(F.col("raw").isNull(), F.lit("null_value"))
              .when(~F.col("is_object"), F.lit("not_an_object"))
              .when(F.col("time").isNull(), F.lit("no_time")))
    return own_table(d.withColumn("reason", reason).where(F.col("reason").isNotNull())
                     .select("partition", "offset", "reason", "raw"), "behaviour_rejects")


def order_then_pay_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Unkeyed: every order immediately followed by a pay, rendered as the pay event."""
    nx = next_events(spark, folder, keyed=False)
    hits = nx.where(_is(START_KIND) & _is(NEXT_KIND, "next_behave"))
    return hits.select(
        F.col("userid").alias("start_userid"), F.col("time").alias("start_time"),
        F.col("next_userid").alias("userid"), F.col("next_time").alias("time"),
        render_event(F.col("next_userid"), F.col("next_time"), F.col("next_behave")).alias("text"))


def order_pay_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: every order whose next event of that user is a pay."""
    nx = next_events(spark, folder, keyed=True)
    hits = nx.where(_is(START_KIND) & _is(NEXT_KIND, "next_behave"))
    return hits.select(
        "userid", F.col("time").alias("start_time"), F.col("next_time").alias("time"),
        render_event(F.col("userid"), F.col("next_time"), F.col("next_behave")).alias("text"))


def _classified_orders(spark: SparkSession, folder: str, keyed: bool, within: int | None) -> DataFrame:
    nx = next_events(spark, folder, keyed=keyed)
    starts = nx.where(_is(START_KIND))
    return classify_starts(starts, "time", "next_time", _is(NEXT_KIND, "next_behave"), within)


def order_pay_timeouts(spark: SparkSession, folder: str, within: int = DEFAULT_WITHIN_MS) -> DataFrame:
    """Per user: each order paid within the limit, timed out at its deadline, or
    ended by another event; matched rows carry the pay as text and timed-out rows
    the order with the timeout label and deadline."""
    c = _classified_orders(spark, folder, keyed=True, within=within)
    text = (F.when(F.col("status") == MATCHED,
                   render_event(F.col("next_userid"), F.col("next_time"), F.col("next_behave")))
            .when(F.col("status") == TIMED_OUT,
                  F.concat(render_event(F.col("userid"), F.col("time"), F.col("behave")),
                           F.lit(TIMEOUT_LABEL), F.col("end_time").cast("string"))))
    return c.select("userid", F.col("time").alias("start_time"), "status", "end_time", text.alias("text"))


def order_then_pay_within(spark: SparkSession, folder: str, within: int = DEFAULT_WITHIN_MS) -> DataFrame:
    """Unkeyed with a time limit: every order matched, timed out or discarded."""
    c = _classified_orders(spark, folder, keyed=False, within=within)
    return c.select(F.col("userid").alias("start_userid"), F.col("time").alias("start_time"), "status",
                    "end_time", F.when(F.col("status") != TIMED_OUT, F.col("next_userid")).alias("userid"))


def _paid_orders(spark: SparkSession, folder: str) -> DataFrame:
    nx = next_events(spark, folder, keyed=True)
    return nx.withColumn("is_order", _is(START_KIND)).withColumn(
        "paid", _is(START_KIND) & _is(NEXT_KIND, "next_behave"))


def order_pay_conversion_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of the order: orders, orders immediately paid by the same user, and the share."""
    p = _paid_orders(spark, folder).where(F.col("is_order"))
    out = p.groupBy(utc_day_of_millis(F.col("time")).alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("paid"), 1)).alias("paid"))
    return out.withColumn("rate", F.col("paid") / F.col("orders"))


def user_order_pay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: kept events, orders, pays, orders immediately paid, first and last time."""
    p = _paid_orders(spark, folder)
    return p.groupBy("userid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("is_order"), 1)).alias("orders"),
        F.count(F.when(_is(NEXT_KIND), 1)).alias("pays"),
        F.count(F.when(F.col("paid"), 1)).alias("paid_orders"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"))


def order_pay_latency_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of the order: exact match count and approximate median and 95th
    percentile of the order-to-pay delay (values drawn from the data, rank error
    about 1/accuracy of the count)."""
    nx = next_events(spark, folder, keyed=True)
    m = nx.where(_is(START_KIND) & _is(NEXT_KIND, "next_behave")).withColumn(
        "delay", F.col("next_time") - F.col("time"))
    q = F.percentile_approx("delay", [0.5, 0.95], accuracy)
    out = m.groupBy(utc_day_of_millis(F.col("time")).alias("day")).agg(
        F.count(F.lit(1)).alias("matches"), q.alias("_q"))
    return out.select("day", "matches", F.col("_q")[0].cast("bigint").alias("p50_ms"),
                      F.col("_q")[1].cast("bigint").alias("p95_ms"))


def behaviour_distinct_users_daily_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per UTC day (HyperLogLog++, late events included)."""
    ev = timed_events(spark, folder).where(F.col("userid").isNotNull())
    return ev.groupBy(utc_day_of_millis(F.col("time")).alias("day")).agg(
        F.approx_count_distinct("userid", rsd).cast("bigint").alias("estimate"))


__all__ = [
    "DISCARDED", "MATCHED", "TIMED_OUT", "behaviour_decode_rejects", "behaviour_distinct_users_daily_approx",
    "late_behaviour_drops", "order_pay_conversion_daily", "order_pay_latency_quantiles_approx",
    "order_pay_per_user", "order_pay_timeouts", "order_then_pay_alerts", "order_then_pay_within",
    "user_order_pay_summary",
]


# --- brute-force statements of the same results, for DuckDB over the tables ---
# One global window per step: exact and simple, but single-threaded at scale.

_DUCK_EVENTS = """
WITH rec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS _n
                 FROM behaviour_records) WHERE _n = 1
), dec AS (
  SELECT "partition", "offset", "timestamp", raw,
         coalesce(try(json_type(raw)) = 'OBJECT', false) AS is_object
  FROM (SELECT *, decode(value) AS raw FROM rec)
), ev AS (
  SELECT "partition", "offset", "timestamp", raw, is_object,
    json_extract_string(obj, '$.userid') AS userid,
    CASE WHEN json_type(obj, '$.time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$.time') AS BIGINT)
         WHEN json_type(obj, '$.time') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(obj, '$.time'), '[+-]?[0-9]+')
           THEN TRY_CAST(json_extract_string(obj, '$.time') AS BIGINT) END AS "time",
    json_extract_string(obj, '$.behave') AS behave
  FROM (SELECT *, CASE WHEN is_object THEN raw END AS obj FROM dec)
), timed AS (SELECT * FROM ev WHERE "time" IS NOT NULL
), wm AS (
  SELECT *, max("time") OVER (ORDER BY "timestamp", "partition", "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS watermark
  FROM timed
), kept AS (SELECT * FROM wm WHERE watermark IS NULL OR "time" > watermark
), per_user AS (
  SELECT *, lead(userid) OVER w AS next_userid, lead("time") OVER w AS next_time,
         lead(behave) OVER w AS next_behave
  FROM kept WHERE userid IS NOT NULL
  WINDOW w AS (PARTITION BY userid ORDER BY "time", "timestamp", "partition", "offset")
), unkeyed AS (
  SELECT *, lead(userid) OVER w AS next_userid, lead("time") OVER w AS next_time,
         lead(behave) OVER w AS next_behave
  FROM kept
  WINDOW w AS (ORDER BY "time", "timestamp", "partition", "offset")
)
"""

_DUCK_TEXT = ("'(' || coalesce({u}, 'null') || ',' || coalesce(CAST({t} AS VARCHAR), 'null') || ','"
              " || coalesce({b}, 'null') || ')'")

LATE_BEHAVIOUR_DROPS_SQL = _DUCK_EVENTS + """
SELECT "partition", "offset", "time", watermark FROM wm WHERE "time" <= watermark
"""

BEHAVIOUR_DECODE_REJECTS_SQL = _DUCK_EVENTS + """
SELECT "partition", "offset",
       CASE WHEN raw IS NULL THEN 'null_value' WHEN NOT is_object THEN 'not_an_object' ELSE 'no_time' END AS reason,
       raw
FROM ev WHERE raw IS NULL OR NOT is_object OR "time" IS NULL
"""

ORDER_THEN_PAY_ALERTS_SQL = _DUCK_EVENTS + """
SELECT userid AS start_userid, "time" AS start_time, next_userid AS userid, next_time AS "time",
       """ + _DUCK_TEXT.format(u="next_userid", t="next_time", b="next_behave") + """ AS text
FROM unkeyed WHERE behave = 'order' AND next_behave = 'pay'
"""

ORDER_PAY_PER_USER_SQL = _DUCK_EVENTS + """
SELECT userid, "time" AS start_time, next_time AS "time",
       """ + _DUCK_TEXT.format(u="userid", t="next_time", b="next_behave") + """ AS text
FROM per_user WHERE behave = 'order' AND next_behave = 'pay'
"""

ORDER_PAY_TIMEOUTS_SQL = _DUCK_EVENTS + """
SELECT userid, "time" AS start_time, status, end_time,
  CASE WHEN status = 'matched' THEN """ + _DUCK_TEXT.format(u="next_userid", t="next_time", b="next_behave") + """
       WHEN status = 'timeout' THEN """ + _DUCK_TEXT.format(u="userid", t='"time"', b="behave") + """
            || '迟到，时间为：' || CAST(end_time AS VARCHAR) END AS text
FROM (
  SELECT *,
    CASE WHEN next_time IS NOT NULL AND next_time - "time" < 21600000 AND next_behave IS NOT DISTINCT FROM 'pay' THEN 'matched'
         WHEN next_time IS NOT NULL AND next_time - "time" < 21600000 THEN 'discarded' ELSE 'timeout' END AS status,
    CASE WHEN next_time IS NOT NULL AND next_time - "time" < 21600000 THEN next_time ELSE "time" + 21600000 END AS end_time
  FROM per_user WHERE behave = 'order')
"""

ORDER_THEN_PAY_WITHIN_SQL = _DUCK_EVENTS + """
SELECT userid AS start_userid, "time" AS start_time, status, end_time,
       CASE WHEN status <> 'timeout' THEN next_userid END AS userid
FROM (
  SELECT *,
    CASE WHEN next_time IS NOT NULL AND next_time - "time" < 21600000 AND next_behave IS NOT DISTINCT FROM 'pay' THEN 'matched'
         WHEN next_time IS NOT NULL AND next_time - "time" < 21600000 THEN 'discarded' ELSE 'timeout' END AS status,
    CASE WHEN next_time IS NOT NULL AND next_time - "time" < 21600000 THEN next_time ELSE "time" + 21600000 END AS end_time
  FROM unkeyed WHERE behave = 'order')
"""

ORDER_PAY_CONVERSION_DAILY_SQL = _DUCK_EVENTS + """
SELECT strftime(make_timestamp("time" * 1000), '%Y-%m-%d') AS day, count(*) AS orders,
       count(*) FILTER (WHERE next_behave = 'pay') AS paid,
       count(*) FILTER (WHERE next_behave = 'pay') / count(*) AS rate
FROM per_user WHERE behave = 'order' GROUP BY 1
"""

USER_ORDER_PAY_SUMMARY_SQL = _DUCK_EVENTS + """
SELECT userid, count(*) AS events, count(*) FILTER (WHERE behave = 'order') AS orders,
       count(*) FILTER (WHERE behave = 'pay') AS pays,
       count(*) FILTER (WHERE behave = 'order' AND next_behave = 'pay') AS paid_orders,
       min("time") AS first_time, max("time") AS last_time
FROM per_user GROUP BY userid
"""


# The event kinds the behaviour stream is meant to carry.
CANONICAL_KINDS = ["view", "cart", "order", "pay", "refund"]
# Zero-width and byte-order characters that make a kind look right but fail an exact match.
INVISIBLE = "[\u200b\u200c\u200d\u2060\ufeff]"


def behaviour_kind_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw kind text of the timed events with its count, whether it
    is one of the canonical kinds exactly, and its normalised form (trimmed, lower
    case, invisible characters removed): kinds that normalise to a canonical one
    but are not exact silently break order-then-pay matching."""
    ev = timed_events(spark, folder)
    norm = F.lower(F.trim(F.regexp_replace(F.col("behave"), INVISIBLE, "")))
    out = ev.groupBy("behave").agg(F.count(F.lit(1)).alias("events"))
    return out.select("behave", "events",
                      F.coalesce(F.col("behave").isin(CANONICAL_KINDS), F.lit(False)).alias("canonical"),
                      F.regexp_replace(norm, r"^\s+|\s+$", "").alias("normalized"))


BEHAVIOUR_KIND_QUALITY_SQL = _DUCK_EVENTS + """
SELECT behave, count(*) AS events, coalesce(behave IN ('view', 'cart', 'order', 'pay', 'refund'), false) AS canonical,
       regexp_replace(lower(trim(regexp_replace(behave, '""" + INVISIBLE + """', '', 'g'))),
                      '^\\s+|\\s+$', '', 'g') AS normalized
FROM timed GROUP BY behave
"""
