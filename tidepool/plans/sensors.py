"""Sensor text jobs: decode comma-separated readings, hash and split sensor ids,
per-sensor means and top values, and their add/retract changelogs.

Input is a table of lines as a line reader delivers them: ``file``,
``line_no`` (1-based) and ``value``. Arrival order is (file, line_no).
Decoding follows ``tidepool.sources.sensor_text``; every job takes
``on_bad_line`` ("fail", the default, or "skip").
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.strings import split_tokens, string_hash, utf16_length
from tidepool.operators.changelog import mean_changes, top2_changes
from tidepool.operators.means import running_mean_exact
from tidepool.operators.ordering import quantile_bucket, running_sums, running_top2
from tidepool.operators.topk import rankable, top_k
from tidepool.sinks.targets import own_table
from tidepool.sources import sensor_text
from tidepool.sources.tables import read_table

TABLE = "sensor_lines"
CONFIGURED_HASH_FACTOR = 31
ARRIVAL = ["file", "line_no"]


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def readings(spark: SparkSession, folder: str, on_bad_line: str = "fail") -> DataFrame:
    """``(file, line_no, id, ts, temp)`` for every good line; re-sent lines count again."""
    return sensor_text.decode(lines(spark, folder), on_bad_line)


def id_hashes(readings_df: DataFrame, factor: int = CONFIGURED_HASH_FACTOR) -> DataFrame:
    return readings_df.select("id", "ts", string_hash("id", factor).alias("hash"))


def id_tokens(readings_df: DataFrame) -> DataFrame:
    """One row per underscore token of each reading's id (inner: an id of only
    underscores gives no rows)."""
    exploded = readings_df.select("id", "ts", F.explode(split_tokens("id")).alias("word"))
    return exploded.select("id", "ts", "word", utf16_length("word").alias("length"))


# --- jobs -----------------------------------------------------------------

def sensor_id_hashes(spark: SparkSession, folder: str, on_bad_line: str = "skip") -> DataFrame:
    """Each decoded reading with the hash of its sensor id times the configured factor 31."""
    return id_hashes(readings(spark, folder, on_bad_line))


def sensor_hash_factors(spark: SparkSession, folder: str, on_bad_line: str = "skip") -> DataFrame:
    """Each distinct sensor id with its hash under the default factor 12 and the configured 31."""
    ids = readings(spark, folder, on_bad_line).select("id").distinct()
    return ids.select("id", string_hash("id", 12).alias("hash_12"),
                      string_hash("id", CONFIGURED_HASH_FACTOR).alias("hash_31"))


def sensor_id_tokens(spark: SparkSession, folder: str, on_bad_line: str = "skip") -> DataFrame:
    """One row per underscore token of each reading's sensor id, with its UTF-16 length."""
    return id_tokens(readings(spark, folder, on_bad_line))


def sensor_token_counts(spark: SparkSession, folder: str, on_bad_line: str = "skip") -> DataFrame:
    """Per token: occurrences over all readings and the number of distinct sensors holding it."""
    t = id_tokens(readings(spark, folder, on_bad_line))
    return t.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"),
                                 F.count_distinct("id").alias("sensors"),
                                 F.first("length").alias("length"))


def sensor_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that do not decode, with the reason, in a table of their own."""
    return own_table(sensor_text.line_rejects(lines(spark, folder)), "sensor_rejects")


def sensor_mean_final(spark: SparkSession, folder: str, on_bad_line: str = "skip") -> DataFrame:
    """Unweighted mean temperature per sensor over all readings (NaN if any is NaN)."""
    r = readings(spark, folder, on_bad_line)
    return r.groupBy("id").agg(F.avg("temp").alias("avg"))


def sensor_top_k(spark: SparkSession, folder: str, k: int = 2, positive_only: bool = False,
                 on_bad_line: str = "skip") -> DataFrame:
    """The k largest temperatures per sensor (NaN never ranks)."""
    return top_k(readings(spark, folder, on_bad_line), ["id"], "temp", k, positive_only)


def sensor_top2_final(spark: SparkSession, folder: str, on_bad_line: str = "skip") -> DataFrame:
    """The two largest positive temperatures per sensor, ranked."""
    return sensor_top_k(spark, folder, 2, True, on_bad_line)


def mean_changelog(r: DataFrame) -> DataFrame:
    """Running mean per sensor of readings ``(file, line_no, id, temp)`` as a changelog.

    The running mean comes from exact decimal prefix sums over (sensor, file)
    chunks, so a hot sensor is spread over many tasks; a mean counts as unchanged
    exactly when it is numerically equal to the previous one."""
    m = running_mean_exact(r, ["id"], ARRIVAL, "file", F.col("temp"), F.lit(1), "avg")
    ch = mean_changes(m, ["id"], ARRIVAL, "avg", bucket_col="file")
    return ch.select("file", "line_no", "is_add", "id", F.col("value").alias("avg"))


def top2_changelog(r: DataFrame) -> DataFrame:
    """Top two positive temperatures per sensor of readings, re-emitted on every reading."""
    r = r.withColumn("_v", F.when(rankable(F.col("temp"), True), F.col("temp")))
    run = running_top2(r, ["id"], ARRIVAL, "file", "_v", "first", "second", "before_first", "before_second")
    ch = top2_changes(run, "before_first", "before_second", "first", "second")
    return ch.select("file", "line_no", "is_add", "rank", "id", "v")


def sensor_mean_changelog(spark: SparkSession, folder: str, on_bad_line: str = "skip") -> DataFrame:
    """Running mean per sensor in arrival order as retractions and additions."""
    return mean_changelog(readings(spark, folder, on_bad_line))


def sensor_top2_changelog(spark: SparkSession, folder: str, on_bad_line: str = "skip") -> DataFrame:
    """Top two positive temperatures per sensor, re-emitted (retract all, add all) on every reading."""
    return top2_changelog(readings(spark, folder, on_bad_line))


def sensor_unique_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Re-sent lines collapsed: one row per distinct (id, ts, temp) with its copies
    and the first (file, line_no) it arrived at. NaN equals NaN."""
    r = readings(spark, folder, "skip")
    out = r.groupBy("id", "ts", "temp").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("file", "line_no")).alias("_first"))
    return out.select("id", "ts", "temp", "copies", F.col("_first.file").alias("first_file"),
                      F.col("_first.line_no").alias("first_line_no"))


def sensor_temp_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per sensor: exact count of non-NaN temperatures and approximate median and
    95th percentile (values from the data; rank error about 1/accuracy of n)."""
    r = readings(spark, folder, "skip").where(~F.isnan("temp"))
    q = F.percentile_approx("temp", [0.5, 0.95], accuracy)
    out = r.groupBy("id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


# --- brute-force statements of the same results, for DuckDB over the tables ---

_DUCK_READINGS = r"""
WITH split_lines AS (
  SELECT file, line_no, value, string_split(regexp_replace(value, ',+$', ''), ',') AS fl FROM sensor_lines
), typed AS (
  SELECT file, line_no, value, len(fl) AS n, fl[1] AS id,
    CASE WHEN regexp_full_match(fl[2], '[+-]?[0-9]+') THEN TRY_CAST(fl[2] AS BIGINT) END AS ts,
    CASE WHEN regexp_full_match(fl[3], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*')
         THEN TRY_CAST(regexp_replace(fl[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS temp
  FROM split_lines
), classified AS (
  SELECT *, CASE WHEN n < 3 THEN 'too_few_fields' WHEN ts IS NULL THEN 'bad_ts' WHEN temp IS NULL THEN 'bad_temp' END AS reason
  FROM typed
), readings AS (SELECT file, line_no, id, ts, temp FROM classified WHERE reason IS NULL
)
"""

# Java's String.hashCode from code points (supplementary characters as surrogate pairs).
_DUCK_JAVA_HASH = r"""CASE WHEN {s} IS NULL OR regexp_full_match({s},
  '[\t\n\x0B\f\r\x1C-\x1F \x{{1680}}\x{{2000}}-\x{{2006}}\x{{2008}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{205F}}\x{{3000}}]*') THEN -1
 ELSE CAST(((list_reduce(list_prepend(0::BIGINT, flatten(list_transform(string_split({s}, ''), lambda c:
   CASE WHEN unicode(c) > 65535 THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
        ELSE [unicode(c)] END))), lambda h, u: (h * 31 + u) % 4294967296) * {f}) % 4294967296 + 6442450944) % 4294967296
   - 2147483648 AS INTEGER) END"""
# The last line maps [0, 2^32) to the signed range: ((x + 2^31) mod 2^32) - 2^31.

_DUCK_TOKENS = r"""CASE WHEN {s} = '' THEN [''] WHEN regexp_full_match({s}, '_+') THEN []::VARCHAR[]
  ELSE string_split(regexp_replace({s}, '_+$', ''), '_') END"""
_DUCK_UTF16_LEN = r"CAST(length({s}) + len(regexp_extract_all({s}, '[\x{{10000}}-\x{{10FFFF}}]')) AS INTEGER)"

SENSOR_ID_HASHES_SQL = _DUCK_READINGS + "SELECT id, ts, " + _DUCK_JAVA_HASH.format(s="id", f=31) + " AS hash FROM readings"

SENSOR_HASH_FACTORS_SQL = _DUCK_READINGS + ("SELECT id, " + _DUCK_JAVA_HASH.format(s="id", f=12) + " AS hash_12, "
                                            + _DUCK_JAVA_HASH.format(s="id", f=31)
                                            + " AS hash_31 FROM (SELECT DISTINCT id FROM readings)")

SENSOR_ID_TOKENS_SQL = _DUCK_READINGS + ("SELECT id, ts, word, " + _DUCK_UTF16_LEN.format(s="word")
                                         + " AS length FROM (SELECT id, ts, unnest(" + _DUCK_TOKENS.format(s="id")
                                         + ") AS word FROM readings)")

SENSOR_TOKEN_COUNTS_SQL = _DUCK_READINGS + ("SELECT word, count(*) AS occurrences, count(DISTINCT id) AS sensors, "
                                            + _DUCK_UTF16_LEN.format(s="word") + " AS length FROM (SELECT id, unnest("
                                            + _DUCK_TOKENS.format(s="id") + ") AS word FROM readings) GROUP BY word")

SENSOR_LINE_REJECTS_SQL = _DUCK_READINGS + "SELECT file, line_no, value, reason FROM classified WHERE reason IS NOT NULL"

SENSOR_MEAN_FINAL_SQL = _DUCK_READINGS + "SELECT id, avg(temp) AS avg FROM readings GROUP BY id"

SENSOR_TOP2_FINAL_SQL = _DUCK_READINGS + """
SELECT id, v, rank FROM (
  SELECT id, temp AS v, CAST(row_number() OVER (PARTITION BY id ORDER BY temp DESC) AS INTEGER) AS rank
  FROM readings WHERE temp > 0 AND NOT isnan(temp)) WHERE rank <= 2
"""

SENSOR_TOP_K_SQL = _DUCK_READINGS + """
SELECT id, v, rank FROM (
  SELECT id, temp AS v, CAST(row_number() OVER (PARTITION BY id ORDER BY temp DESC) AS INTEGER) AS rank
  FROM readings WHERE NOT isnan(temp)) WHERE rank <= 2
"""

SENSOR_UNIQUE_READINGS_SQL = _DUCK_READINGS + """
SELECT id, ts, temp, count(*) AS copies, min({'f': file, 'l': line_no}).f AS first_file,
       min({'f': file, 'l': line_no}).l AS first_line_no
FROM readings GROUP BY id, ts, temp
"""

# The running mean of finite readings is the exact decimal sum divided by the count,
# rounded half up at 18 places and then to the nearest double: in integer units of
# 1e-18, q = round_half_up(units / n), read back through its text "<q>e-18".
_DUCK_EXACT_MEAN = """CAST(CAST(CASE WHEN {u} >= 0 THEN (2 * {u} + {n}) // (2 * {n})
                           ELSE -((-2 * {u} + {n}) // (2 * {n})) END AS VARCHAR) || 'e-18' AS DOUBLE)"""
_DUCK_UNITS = "CAST(replace(CAST({s} AS VARCHAR), '.', '') AS HUGEINT)"

SENSOR_MEAN_CHANGELOG_SQL = _DUCK_READINGS + """
, x AS (
  SELECT *, CASE WHEN isnan(temp) OR isinf(temp) THEN NULL ELSE CAST(CAST(temp AS VARCHAR) AS DECIMAL(38, 18)) END AS d,
         CASE WHEN isnan(temp) THEN 1 ELSE 0 END AS is_nan,
         CASE WHEN temp = 'inf'::DOUBLE THEN 1 ELSE 0 END AS is_pinf,
         CASE WHEN temp = '-inf'::DOUBLE THEN 1 ELSE 0 END AS is_ninf
  FROM readings)
, sums AS (
  SELECT file, line_no, id, coalesce(sum(d) OVER w, 0) AS s, count(*) OVER w AS n, sum(is_nan) OVER w AS nn,
         sum(is_pinf) OVER w AS pi, sum(is_ninf) OVER w AS ni
  FROM x WINDOW w AS (PARTITION BY id ORDER BY file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
, running AS (
  SELECT *, CASE WHEN nn > 0 OR (pi > 0 AND ni > 0) THEN 'nan'::DOUBLE WHEN pi > 0 THEN 'inf'::DOUBLE
                 WHEN ni > 0 THEN '-inf'::DOUBLE
                 ELSE """ + _DUCK_EXACT_MEAN.format(u=_DUCK_UNITS.format(s="s"), n="n") + """ END AS avg
  FROM sums)
, changed AS (
  SELECT *, lag(avg) OVER o AS prev, row_number() OVER o AS k
  FROM running WINDOW o AS (PARTITION BY id ORDER BY file, line_no))
, emitted AS (SELECT * FROM changed WHERE k = 1 OR avg IS DISTINCT FROM prev)
SELECT file, line_no, false AS is_add, id, prev AS avg FROM emitted WHERE k > 1
UNION ALL
SELECT file, line_no, true AS is_add, id, avg FROM emitted
"""

SENSOR_TOP2_CHANGELOG_SQL = _DUCK_READINGS + """
, pooled AS (
  SELECT file, line_no, id,
    list_sort(list(CASE WHEN temp > 0 AND NOT isnan(temp) THEN temp END) OVER (PARTITION BY id ORDER BY file, line_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'DESC', 'NULLS LAST') AS now_l,
    list_sort(list(CASE WHEN temp > 0 AND NOT isnan(temp) THEN temp END) OVER (PARTITION BY id ORDER BY file, line_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'DESC', 'NULLS LAST') AS before_l
  FROM readings
)
SELECT * FROM (
  SELECT file, line_no, false AS is_add, 1 AS rank, id, before_l[1] AS v FROM pooled
  UNION ALL SELECT file, line_no, false, 2, id, before_l[2] FROM pooled
  UNION ALL SELECT file, line_no, true, 1, id, now_l[1] FROM pooled
  UNION ALL SELECT file, line_no, true, 2, id, now_l[2] FROM pooled) WHERE v IS NOT NULL
"""


def hourly_partials(r: DataFrame) -> DataFrame:
    """Hourly partial aggregates of readings per (sensor, node, UTC hour): the sum
    and count of temperatures and the two largest positive ones. ``node`` is the
    file's base name; readings with a time outside the years 1 to 9999 fall in a
    NULL hour."""
    from tidepool.functions.time import seconds_to_timestamp
    staged = r.select(
        F.col("id").alias("sensor_id"), F.regexp_extract("file", r"([^/]+?)(\.[^./]*)?$", 1).alias("node"),
        seconds_to_timestamp(F.col("ts") - F.pmod(F.col("ts"), F.lit(3600))).alias("window_start"), "temp")
    keys = ["sensor_id", "node", "window_start"]
    sums = staged.groupBy(*keys).agg(F.sum("temp").alias("temp_sum"), F.count("temp").alias("temp_count"))
    tops = top_k(staged, keys, "temp", 2, True).groupBy(*keys).agg(
        F.max(F.when(F.col("rank") == 1, F.col("v"))).alias("top_first"),
        F.max(F.when(F.col("rank") == 2, F.col("v"))).alias("top_second"))
    on = [sums[k].eqNullSafe(tops[k]) for k in keys]
    out = sums.join(tops, on[0] & on[1] & on[2], "left")
    return out.select(*[sums[k] for k in keys], "temp_sum", "temp_count", "top_first", "top_second")


def sensor_hourly_partials(spark: SparkSession, folder: str, on_bad_line: str = "skip") -> DataFrame:
    """Hourly partial sums, counts and top-two per sensor and node from the sensor
    lines: the stored-partials input that the rollup jobs merge."""
    return hourly_partials(readings(spark, folder, on_bad_line))


SENSOR_HOURLY_PARTIALS_SQL = _DUCK_READINGS + r"""
, staged AS (
  SELECT id AS sensor_id, regexp_extract(file, '([^/]+?)(\.[^./]*)?$', 1) AS node,
         CASE WHEN ts - (ts % 3600 + 3600) % 3600 BETWEEN -62135596800 AND 253402300799
              THEN to_timestamp(ts - (ts % 3600 + 3600) % 3600) END AS window_start, temp
  FROM readings)
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, node, window_start ORDER BY temp DESC) AS r
  FROM staged WHERE temp > 0 AND NOT isnan(temp))
SELECT s.sensor_id, s.node, s.window_start, sum(s.temp) AS temp_sum, count(s.temp) AS temp_count,
       (SELECT max(temp) FROM ranked x WHERE x.r = 1 AND x.sensor_id = s.sensor_id AND x.node = s.node
          AND x.window_start IS NOT DISTINCT FROM s.window_start) AS top_first,
       (SELECT max(temp) FROM ranked x WHERE x.r = 2 AND x.sensor_id = s.sensor_id AND x.node = s.node
          AND x.window_start IS NOT DISTINCT FROM s.window_start) AS top_second
FROM staged s GROUP BY s.sensor_id, s.node, s.window_start
"""


def heat_episodes(readings_df: DataFrame, limit: float = 30.0, least: int = 3) -> DataFrame:
    """Longest runs of at least ``least`` readings above ``limit`` in a sensor's order of time, then temperature (NaN last, never hot).

    Equal readings count once. The hot readings of a run have the same number of others before
    them. That number is counted over balanced buckets, so one busy sensor is spread over many tasks.
    """
    once = readings_df.select("id", "ts", "temp").distinct()
    hot = (F.col("temp") > limit) & ~F.isnan("temp")
    placed = once.withColumn("_bucket", quantile_bucket(once, "ts"))
    counted = running_sums(placed, ["id"], ["ts", "temp"], "_bucket", {"others": F.when(hot, 0).otherwise(1).cast("bigint")})
    runs = counted.where(hot).groupBy("id", "others").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("readings"), F.max("temp").alias("peak"))
    return runs.where(F.col("readings") >= least).drop("others")


def sensor_heat_episodes(spark: SparkSession, folder: str, on_bad_line: str = "skip") -> DataFrame:
    """Every episode in which a sensor reads above 30 degrees three times or more in a row."""
    return heat_episodes(readings(spark, folder, on_bad_line))


SENSOR_HEAT_EPISODES_SQL = _DUCK_READINGS + """
, once AS (SELECT DISTINCT id, ts, temp FROM readings)
, counted AS (
  SELECT *, temp > 30 AND NOT isnan(temp) AS hot,
         count(*) FILTER (WHERE NOT (temp > 30 AND NOT isnan(temp))) OVER (PARTITION BY id ORDER BY ts, temp) AS others
  FROM once)
SELECT id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, max(temp) AS peak
FROM counted WHERE hot GROUP BY id, others HAVING count(*) >= 3
"""
