"""Preparing a training corpus: five stages from raw documents to packed sequences.

Every stage takes (spark, documents, folder of the input tables) and returns a DataFrame.
``run`` writes each result as Parquet and reads it back for the next stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.lines import without_repeated_lines
from tidepool.llm.packing import packed
from tidepool.llm.quality import score_documents
from tidepool.llm.rules import judge_documents
from tidepool.llm.simhash import near_duplicates
from tidepool.session import new_work_dir
from tidepool.sources.tables import read_table


def _carried(docs: DataFrame) -> DataFrame:
    """Id and text with all other columns in one, so that no added column meets one of theirs."""
    return docs.select("doc_id", "text", F.struct(F.lit(None).alias("none"), *_others(docs)).alias("others"))


def _others(docs: DataFrame) -> list[str]:
    return [c for c in docs.columns if c not in ("doc_id", "text")]


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` made from ``_carried(docs)`` with the columns of ``docs``."""
    return rows.select("doc_id", "text", *[F.col("others")[c].alias(c) for c in _others(docs)]).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines are mostly good: a quality of at least 0.7."""
    scored = score_documents(_carried(docs), read_table(spark, folder, "labels"))
    return _restored(scored.where("score >= 0.7"), docs)


def within_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = judge_documents(_carried(docs), read_table(spark, folder, "labels"))
    return _restored(judged.where("kept"), docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat earlier ones, with the new length; those left without a word go."""
    cut = without_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every group of near duplicates: the first by doc_id.

    Rows that repeat a doc_id are duplicates like any others. A row without an id comes last
    in its group, so it stays only if no other row of the group has one.
    """
    path = new_work_dir(spark, "numbered") + "/rows"
    docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("number"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "number"))
    kept = groups.join(rows.select("number", "row.doc_id"), "number").groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select("first.number"), "number", "left_semi").select("row.*")


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences."""
    return packed(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", within_rules),
    ("line dedup", without_repeats),
    ("near duplicates", one_of_each),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents."""
    docs, out = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
