"""Connected components of a graph that is only ever held as a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from danmuflow.llm.storage import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hangs each vertex's larger (or else its smaller) neighbours on its smallest neighbour."""
    near = edges.union(edges.select("v", "u")).toDF("u", "v")
    if not larger:
        near = near.where("v < u")
    least = near.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("root"))
    hung = near.join(least, "u")
    if larger:
        hung = hung.where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v"))
    else:
        hung = hung.select(F.col("v").alias("u"), F.col("root").alias("v")).union(
            least.select("u", F.col("root").alias("v")))
    return hung.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``(u, v)``; a component is named by its smallest id.

    Alternates two kinds of stars until every vertex hangs on the smallest one of its
    component, which takes about as many steps as the logarithm of the longest path.
    """
    now = stored(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                 .where("u <> v").distinct(), "edges")
    mark = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
        now = stored(_star(_star(now, True), False), "edges")
    return now.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        now.select("v", "v").distinct())
