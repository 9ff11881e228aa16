"""Aggregate functions callable by name from SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_aggregates(spark: SparkSession) -> None:
    """Registers ``mean_temp``, the mean per key: the built-in average under a name of its own.

    It aggregates partially before the shuffle, and a group that holds NaN has the mean NaN.
    """
    registry = spark._jsparkSession.sessionState().functionRegistry()
    identifier = spark._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier
    average = identifier("avg")
    registry.registerFunction(identifier("mean_temp"), registry.lookupFunction(average).get(),
                              registry.lookupFunctionBuilder(average).get())
