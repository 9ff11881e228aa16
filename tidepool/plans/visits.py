"""What users do over time: sessions, and the way from a view to a payment.

Both jobs first reduce a user's events to short spans of time whose events cannot be told
apart by the result, or are few by nature. So a user with a third of all events is no
single task's work, and events may come in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.time import utc_day_of_millis
from tidepool.plans.behaviour import RECORD_COLS, decode, timed_events
from tidepool.sources.topics import read_records

FUNNEL = ("view", "cart", "order", "pay")


def _last(kind: str) -> Column:
    return F.max(F.when(F.col("behave") == kind, F.col("time")))


def sessions(events: DataFrame, gap: int = 1_800_000) -> DataFrame:
    """Cuts each user's ``events`` (userid, time, behave) where more than ``gap`` ms pass without one.

    Events within a span of ``gap`` ms always share a session, so each span becomes one row
    before the spans of a user are put in order. A null userid or time is left out.
    """
    events = events.where(F.col("userid").isNotNull() & F.col("time").isNotNull())
    spans = events.groupBy("userid", F.floor(F.col("time") / gap).alias("span")).agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count("*").alias("events"),
        F.count(F.when(F.col("behave") == "order", 1)).alias("orders"), F.count(F.when(F.col("behave") == "pay", 1)).alias("pays"),
        _last("order").alias("last_order"), _last("pay").alias("last_pay"))
    order = Window.partitionBy("userid").orderBy("span")
    begins = F.col("start_time") - F.lag("end_time").over(order) > gap
    numbered = spans.withColumn("begins", F.when(begins, 1).otherwise(0)).withColumn("session", F.sum("begins").over(order))
    found = numbered.groupBy("userid", "session").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("events").alias("events"),
        F.sum("orders").alias("orders"), F.sum("pays").alias("pays"),
        F.max("last_order").alias("last_order"), F.max("last_pay").alias("last_pay"))
    unpaid = F.col("last_order").isNotNull() & (F.col("last_pay").isNull() | (F.col("last_pay") < F.col("last_order")))
    return found.select("userid", "start_time", "end_time", "events", "orders", "pays", unpaid.alias("unpaid_order"))


def behaviour_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of all users, cut at 30 minutes without an event; late events count."""
    return sessions(timed_events(spark, folder))


BEHAVIOUR_SESSIONS_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", decode(value) AS raw FROM behaviour_records),
ev AS (
  SELECT json_extract_string(raw, '$.userid') AS userid, json_extract_string(raw, '$.behave') AS behave,
         CASE WHEN regexp_full_match(json_extract_string(raw, '$.time'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(raw, '$.time') AS BIGINT) END AS "time"
  FROM (SELECT CASE WHEN try(json_type(raw)) = 'OBJECT' THEN raw END AS raw FROM rec)),
marked AS (
  SELECT *, CASE WHEN "time" - lag("time") OVER (PARTITION BY userid ORDER BY "time") > 1800000 THEN 1 ELSE 0 END AS begins
  FROM ev WHERE userid IS NOT NULL AND "time" IS NOT NULL),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY userid ORDER BY "time") AS session FROM marked)
SELECT userid, min("time") AS start_time, max("time") AS end_time, count(*) AS events,
       count(*) FILTER (WHERE behave = 'order') AS orders, count(*) FILTER (WHERE behave = 'pay') AS pays,
       coalesce(max("time") FILTER (WHERE behave = 'order') > coalesce(max("time") FILTER (WHERE behave = 'pay'), -9e18), false) AS unpaid_order
FROM numbered GROUP BY userid, session
"""


def _led_through(parts: str, step: str) -> Column:
    """Where each of the steps 0 to 4 leads through ``parts`` in order; ``step`` says where step s leads through part p."""
    return F.expr(f"aggregate(array_sort({parts}), sequence(0, {len(FUNNEL)}), (led, p) -> transform(led, s -> {step}))")


def funnel(events: DataFrame, kinds: tuple[str, ...] = FUNNEL) -> DataFrame:
    """(userid, day, steps): how many of ``kinds`` a user had one after another on a UTC day, each strictly later than the one before.

    A stretch of time is summed up by where it leads from every step, and stretches join into longer
    ones: first the events of one millisecond, then at most 60,000 of those in a minute, then the
    minutes of a day. A null userid or time is left out.
    """
    events = events.where(F.col("userid").isNotNull() & F.col("time").isNotNull())
    bit = sum((F.when(F.col("behave") == kind, 1 << i).otherwise(0) for i, kind in enumerate(kinds)), F.lit(0))
    moments = events.groupBy("userid", "time").agg(F.bit_or(bit).alias("kinds"))
    minutes = moments.groupBy("userid", F.floor(F.col("time") / 60_000).alias("minute")).agg(
        F.collect_list(F.when(F.col("kinds") > 0, F.struct("time", "kinds"))).alias("parts"))
    minutes = minutes.select("userid", "minute", _led_through("parts", "s + (shiftright(p.kinds, s) & 1)").alias("led"))
    days = minutes.groupBy("userid", utc_day_of_millis(F.col("minute") * 60_000).alias("day")).agg(F.collect_list(F.struct("minute", "led")).alias("parts"))
    return days.select("userid", "day", _led_through("parts", "p.led[s]")[0].alias("steps"))


def purchase_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, the users with any event and those who came as far as a view, cart, order and pay."""
    steps = funnel(decode(read_records(spark, folder, "order_history_records", columns=RECORD_COLS)))
    reached = [F.count(F.when(F.col("steps") >= i, 1)).alias(name) for i, name in enumerate(("viewed", "carted", "ordered", "paid"), 1)]
    return steps.groupBy("day").agg(F.count("*").alias("users"), *reached)


PURCHASE_FUNNEL_DAILY_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", decode(value) AS raw FROM order_history_records),
ev AS (
  SELECT json_extract_string(raw, '$.userid') AS userid, json_extract_string(raw, '$.behave') AS behave,
         CASE WHEN regexp_full_match(json_extract_string(raw, '$.time'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(raw, '$.time') AS BIGINT) END AS t
  FROM (SELECT CASE WHEN try(json_type(raw)) = 'OBJECT' THEN raw END AS raw FROM rec)),
e AS (SELECT *, strftime(make_timestamp(t * 1000), '%Y-%m-%d') AS day FROM ev WHERE userid IS NOT NULL AND t IS NOT NULL),
v AS (SELECT userid, day, min(t) AS t FROM e WHERE behave = 'view' GROUP BY ALL),
c AS (SELECT e.userid, e.day, min(e.t) AS t FROM e JOIN v ON e.userid = v.userid AND e.day = v.day AND e.t > v.t WHERE behave = 'cart' GROUP BY ALL),
o AS (SELECT e.userid, e.day, min(e.t) AS t FROM e JOIN c ON e.userid = c.userid AND e.day = c.day AND e.t > c.t WHERE behave = 'order' GROUP BY ALL),
p AS (SELECT e.userid, e.day, min(e.t) AS t FROM e JOIN o ON e.userid = o.userid AND e.day = o.day AND e.t > o.t WHERE behave = 'pay' GROUP BY ALL)
SELECT day, count(DISTINCT userid) AS users, (SELECT count(*) FROM v WHERE v.day = e.day) AS viewed, (SELECT count(*) FROM c WHERE c.day = e.day) AS carted,
       (SELECT count(*) FROM o WHERE o.day = e.day) AS ordered, (SELECT count(*) FROM p WHERE p.day = e.day) AS paid
FROM e GROUP BY day
"""
