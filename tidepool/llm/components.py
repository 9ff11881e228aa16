"""Connected components of a graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b; long) that is not the smallest of its component.

    Each pass ties the larger neighbours of a node to its smallest one, then the smaller
    ones, until every component is a star around its smallest node. That takes a number of
    passes in the order of the logarithm of the longest path, and the links never grow in
    number. Null ends are ignored.
    """
    checkpoint_root(links.sparkSession)
    stars = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        stars = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("least"))
        tied = stars.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                             F.col("least").alias("b"))
        stars = tied.distinct().checkpoint()
        before, state = state, stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if before == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
