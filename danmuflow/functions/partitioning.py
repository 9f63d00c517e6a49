"""Parallelism helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame) -> DataFrame:
    """Spreads rows over all cores before CPU-heavy per-row work when the input
    yields fewer tasks than there are cores (a small file of few row groups).

    Large inputs already split into many tasks and are returned unchanged, so
    no shuffle is added where the scan is parallel by itself.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` holds, testing it above an expensive projection.

    A plain filter on a column computed by an expensive expression (a JSON
    parse, a regex over a page) is pushed below the projection by the
    optimizer, so the expression runs once in the filter and again in the
    projection. Testing a generated copy of the condition keeps the filter
    above the projection, so the expression runs once per row.
    """
    return (df.withColumn("_keep", F.explode_outer(F.array(condition)))
            .where(F.col("_keep")).drop("_keep"))
