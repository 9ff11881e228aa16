"""Comma-separated sensor lines: ``id,epoch_seconds,temperature``.

Lines are split on every comma with trailing empty fields dropped, as Java's
``String.split(",")`` does; extra fields are ignored. A line is good when it
has at least three fields, the second is an optionally signed decimal 64-bit
integer without blanks, and the third is a decimal or exponent number, NaN or
Infinity, with blanks around allowed. Bad lines either fail the job (the
default, like a strict reader) or are skipped; ``line_rejects`` lists them with
a reason so that a lenient run loses nothing silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TS_PATTERN = r"^[+-]?[0-9]+\z"
# Java's Double.parseDouble without its hexadecimal and type-suffix forms;
# characters up to U+0020 around the number are blanks.
TEMP_PATTERN = r"^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*\z"
BLANKS_AROUND = r"^[\x00-\x20]+|[\x00-\x20]+$"

REASON_TOO_FEW = "too_few_fields"
REASON_BAD_TS = "bad_ts"
REASON_BAD_TEMP = "bad_temp"

ON_BAD_LINE = ("fail", "skip")


def _fields(value: Column) -> Column:
    return F.split(F.regexp_replace(value, ",+$", ""), ",", -1)


def classify(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``id``, ``ts``, ``temp`` and ``reason`` (NULL for a good line)."""
    fields = _fields(F.col(value_col))
    n = F.size(fields)
    id_text = F.get(fields, 0)
    ts_text = F.get(fields, 1)
    temp_text = F.get(fields, 2)
    ts = F.when(ts_text.rlike(TS_PATTERN), ts_text.try_cast("bigint"))
    temp = F.when(temp_text.rlike(TEMP_PATTERN),
                  F.regexp_replace(temp_text, BLANKS_AROUND, "").try_cast("double"))
    reason = (F.when(n < 3, F.lit(REASON_TOO_FEW))
              .when(ts.isNull(), F.lit(REASON_BAD_TS))
              .when(temp.isNull(), F.lit(REASON_BAD_TEMP)))
    return (lines
            .withColumn("_fields", fields)
            .withColumn("reason", reason)
            .withColumn("id", F.when(F.col("reason").isNull(), id_text))
            .withColumn("ts", F.when(F.col("reason").isNull(), ts))
            .withColumn("temp", F.when(F.col("reason").isNull(), temp))
            .drop("_fields"))


def decode(lines: DataFrame, on_bad_line: str = "fail", value_col: str = "value",
           keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Typed readings ``(*keep, id, ts, temp)`` from sensor lines.

    ``on_bad_line="fail"`` raises inside the executing task at the first bad
    line; ``"skip"`` drops bad lines.
    """
    if on_bad_line not in ON_BAD_LINE:
        raise ValueError(f"on_bad_line must be one of {ON_BAD_LINE}")
    df = classify(lines, value_col)
    if on_bad_line == "fail":
        guard = F.when(F.col("reason").isNotNull(),
                       F.raise_error(F.concat(F.lit("undecodable sensor line ("), F.col("reason"),
                                              F.lit("): "), F.col(value_col))))
        df = df.where(F.coalesce(guard.cast("boolean"), F.lit(True)))
    else:
        df = df.where(F.col("reason").isNull())
    cols = [c for c in keep if c in lines.columns]
    return df.select(*cols, "id", "ts", "temp")


def line_rejects(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Bad lines with their reason: ``(file, line_no, value, reason)``."""
    return (classify(lines, value_col)
            .where(F.col("reason").isNotNull())
            .select("file", "line_no", value_col, "reason"))


def read_lines(spark, path: str) -> DataFrame:
    """Text files as a line reader delivers them: ``(file, line_no, value)``.

    Each file is read whole by one task and split into lines, so line numbers
    are exact and files are the unit of parallelism (one file per day and node
    keeps them bounded). A trailing newline does not make an extra line.
    """
    files = (spark.read.text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("_text")))
    return _explode_lines(files)


def stream_lines(spark, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same as ``read_lines`` for files arriving in a folder, as a stream."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("_text"))
    return _explode_lines(files)


def _explode_lines(files: DataFrame) -> DataFrame:
    body = F.regexp_replace("_text", r"\r?\n\z", "")
    lines = files.select("file", F.posexplode(F.split(body, r"\r?\n", -1)).alias("_pos", "value"))
    return lines.select("file", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "value")
