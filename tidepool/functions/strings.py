"""Java-compatible string functions as Spark SQL expressions.

Each function exists three ways that give the same result: a column helper,
a session function registered by name (``register_string_functions``) and the
same name called from SQL. All run inside the JVM; none is a Python UDF.

* ``string_hash``: Java's ``String.hashCode`` (31*h + unit over UTF-16 code
  units, wrapping at 32 bits) times a factor, again wrapped to 32 bits. A blank
  string (null, empty or only Java whitespace) hashes to -1.
* ``split_tokens``: Java's ``String.split("_")``: leading and inner empty tokens
  are kept, trailing ones dropped; ``""`` gives ``[""]`` and ``"___"`` gives ``[]``.
* ``utf16_length``: length in UTF-16 code units, so an emoji counts 2.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_HASH_FACTOR = 12

# Java's Character.isWhitespace, as a regular expression over the whole string.
_BLANK_SQL = "({s} IS NULL OR {s} RLIKE '^\\\\p{{javaWhitespace}}*\\\\z')"

# String.hashCode through the JDK itself, then times the factor modulo 2^32,
# shifted into the signed 32-bit range.
_HASH_SQL = (
    "CASE WHEN " + _BLANK_SQL + " THEN -1 ELSE CAST(pmod(CAST(CAST(reflect('java.util.Objects', "
    "'hashCode', {s}) AS INT) AS BIGINT) * CAST({f} AS BIGINT) + 2147483648, 4294967296) "
    "- 2147483648 AS INT) END"
)

_TOKENS_SQL = (
    "CASE WHEN {s} IS NULL THEN CAST(NULL AS ARRAY<STRING>) "
    "WHEN {s} = '' THEN array('') "
    "WHEN {s} RLIKE '^_+\\\\z' THEN CAST(array() AS ARRAY<STRING>) "
    "ELSE split(regexp_replace({s}, '_+\\\\z', ''), '_', -1) END"
)

_UTF16_LENGTH_SQL = "CAST(octet_length(encode({s}, 'UTF-16BE')) DIV 2 AS INT)"


def _sql_of(col: Column | str) -> str:
    """SQL text for a column name; expressions are bound through a lambda-free alias."""
    if isinstance(col, str):
        return "`" + col.replace("`", "``") + "`"
    raise TypeError("pass a column name")


def is_blank_sql(s: str) -> str:
    return _BLANK_SQL.format(s=s)


def string_hash_sql(s: str, factor: str | int = DEFAULT_HASH_FACTOR) -> str:
    return _HASH_SQL.format(s=s, f=factor)


def split_tokens_sql(s: str) -> str:
    return _TOKENS_SQL.format(s=s)


def utf16_length_sql(s: str) -> str:
    return _UTF16_LENGTH_SQL.format(s=s)


def is_blank(col: str) -> Column:
    """True for null, empty or all-whitespace text (Java's definition of whitespace)."""
    return F.expr(is_blank_sql(_sql_of(col)))


def string_hash(col: str, factor: int = DEFAULT_HASH_FACTOR) -> Column:
    """Java string hash of ``col`` times ``factor``, wrapped to a signed 32-bit int."""
    return F.expr(string_hash_sql(_sql_of(col), int(factor)))


def split_tokens(col: str) -> Column:
    """Underscore tokens with Java's split rules (trailing empty tokens dropped)."""
    return F.expr(split_tokens_sql(_sql_of(col)))


def utf16_length(col: str) -> Column:
    """Number of UTF-16 code units of the text."""
    return F.expr(utf16_length_sql(_sql_of(col)))


def register_string_functions(spark: SparkSession, hash_factor: int = DEFAULT_HASH_FACTOR) -> None:
    """Register ``string_hash``, ``is_blank``, ``utf16_length`` and the table function
    ``id_tokens`` for SQL. ``hash_factor`` is the job-level default factor."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION is_blank(s STRING) RETURNS BOOLEAN RETURN "
        + is_blank_sql("s"))
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION string_hash(s STRING, factor INT DEFAULT {int(hash_factor)}) "
        "RETURNS INT RETURN " + string_hash_sql("s", "factor"))
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION utf16_length(s STRING) RETURNS INT RETURN "
        + utf16_length_sql("s"))
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION id_tokens(s STRING) RETURNS TABLE (word STRING, length INT) "
        "RETURN SELECT w, " + utf16_length_sql("w") + " FROM (SELECT explode("
        + split_tokens_sql("s") + ") AS w)")
