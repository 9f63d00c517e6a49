"""Ranking helpers that never gather a whole table or group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from danmuflow.session import work_dir


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keeps the first ``n`` rows of every group under ``order`` and numbers them.

    ``row_number`` with a limit is planned as a partial ``WindowGroupLimit``
    before the shuffle, so a hot group sends at most ``n`` rows per input
    partition to the final ranking.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_no",
                      start: Column | int = 1, partitions: int | None = None) -> DataFrame:
    """Numbers all rows consecutively in ``order`` without a single-partition window.

    Rows are range-partitioned on the order, numbered inside each range, and
    shifted by the sizes of the ranges before them (a table with one row per
    range, broadcast). Range bounds come from a sample, so the numbered ranges
    are checkpointed to the shared work folder once and both the sizes and the
    rows are read from there. ``order`` must be a total order for the numbers
    to be deterministic.
    """
    spark = df.sparkSession
    work_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order))).checkpoint(eager=True)
    sizes = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(name, F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local") - 1 + start_col)
            .drop("_range", "_local", "_before"))


def consecutive_ids(df: DataFrame, name: str = "id", start: int = 1,
                    within: Sequence[Column] | None = None) -> DataFrame:
    """Gives every row a distinct id from ``start`` to ``start + count - 1``.

    Cheaper than ``global_row_number`` when ids need not follow a global order:
    the rows are sorted inside their partitions (by ``within``) and checkpointed,
    which fixes each row's partition and position; ids are then the partition's
    offset (from a table of one count per partition, broadcast) plus the
    position. No sample, window or extra shuffle of the rows is needed.
    """
    spark = df.sparkSession
    work_dir(spark)
    sorted_df = df.sortWithinPartitions(*within) if within else df
    fixed = sorted_df.checkpoint(eager=True).withColumn("_mono", F.monotonically_increasing_id())
    fixed = fixed.withColumn("_part", F.shiftright(F.col("_mono"), 33))
    sizes = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    local = F.col("_mono") - F.shiftleft(F.col("_part"), 33)
    return (fixed.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.lit(start) + F.col("_before") + local)
            .drop("_mono", "_part", "_before"))
