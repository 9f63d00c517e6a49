"""Shards of near-equal bytes that keep rows with similar metadata together.

The rows are points in the space of their metadata columns. A part that is larger than the
target is split across its widest column (relative to the whole table's range) where the
running sum of bytes reaches the wanted share; the halves are split again until each holds
the target. The splitting value is found by counting bytes in slices of the range and
looking closer at the slice that holds it, so only a few thousand sums ever reach the driver.
Rows with equal values are ordered by a hash of their own row number, so one value, or one
repeated row, holding a third of all rows can be split like any other.

Defined results: null metadata counts as the smallest value; an empty table has no shards;
repeated rows are placed one by one. A single row is never split, so shards are only as equal
as the largest row allows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from danmuflow.llm.storage import numbered

SLICES = 2048
ROWS_PER_BUCKET = 20_000
TOLERANCE = 0.0002


@dataclass
class _Part:
    """A leaf of the tree: how many shards it still has to become, and its split along a metadata column."""

    shards: int
    axis: int = 0
    low: int = 0
    high: int = 0
    below: int = 0
    goal: float = 0.0
    cut: int | None = None


def _key(value: str, low: float, high: float) -> Column:
    """A 62-bit order key: the value's place in the column's range, then a hash of the row's number."""
    place = F.greatest(F.lit(0.0), (F.coalesce(F.col(value).cast("double"), F.lit(low)) - low) / ((high - low) or 1.0))
    return F.shiftleft((place * ((1 << 30) - 1)).cast("long"), 32) + F.shiftrightunsigned(F.col("_tie"), 32)


def _small_table(beside: DataFrame, schema: str, rows: list[tuple]) -> DataFrame:
    """A table of a few numbers per part, written into the plan itself."""
    names = [field.split()[0] for field in schema.split(", ")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return beside.sparkSession.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema}>>")))


def _split(rows: DataFrame, key: Column, parts: dict[int, _Part]) -> None:
    """Finds the cut of every part in ``parts``, all parts together in each look at the rows.

    A look cuts each part's range into slices and keeps the one slice in which its goal lies.
    """
    open_parts = dict(parts)
    while open_parts:
        asked = _small_table(
            rows, "_part int, _axis int, _low bigint, _high bigint, _step bigint, _below bigint, _goal double",
            [(p, x.axis, x.low, x.high, (x.high - x.low) // SLICES + 1, x.below, x.goal) for p, x in open_parts.items()])
        up_to = F.col("_below") + F.sum("bytes").over(Window.partitionBy("_part").orderBy("slice"))
        found = (rows.join(F.broadcast(asked), "_part").withColumn("_at", key).where("_at between _low and _high")
                 .groupBy("_part", "_below", "_goal", F.expr("(_at - _low) div _step").alias("slice"))
                 .agg(F.sum("_bytes").alias("bytes"), F.min("_at").alias("low"), F.max("_at").alias("high"))
                 .withColumn("up_to", up_to).where("up_to >= _goal and up_to - bytes < _goal").collect())
        for row in found:
            x = open_parts[row["_part"]]
            x.below, x.low, x.high = row["up_to"] - row["bytes"], row["low"], row["high"]
            if x.low == x.high or row["bytes"] <= TOLERANCE * x.goal:
                # The slice goes to the side that it brings nearer to its share.
                x.cut = x.high if x.goal - x.below > row["bytes"] / 2 else x.low - 1
                del open_parts[row["_part"]]


def kd_shards(rows: DataFrame, size: str, metadata: Sequence[str], target_bytes: int | None = None,
              shards: int | None = None) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, both gapless from 0.

    ``size`` names the column of bytes and ``metadata`` the numeric columns to split along. Give
    either the target bytes of a shard or the number of shards.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = numbered(rows.select(columns))
    ends = rows.agg(F.sum(size).alias("bytes"), *[f(F.col(c).cast("double")).alias(f"{c}_{n}")
                                                 for c in metadata for n, f in (("low", F.min), ("high", F.max))]).first()
    total = ends["bytes"] or 0
    shards = shards or max(1, round(total / target_bytes))
    tie = rows.withColumn("_tie", F.xxhash64("_row")).withColumn("_bytes", F.col(size))
    keys = {c: f"_key{i}" for i, c in enumerate(metadata)}
    keyed = tie.withColumns({k: _key(c, ends[f"{c}_low"] or 0.0, ends[f"{c}_high"] or 0.0) for c, k in keys.items()})
    key = F.get(F.array(*keys.values()), F.col("_axis"))
    now, parts = keyed.withColumn("_part", F.lit(0)), {0: _Part(shards)}
    while True:
        widths = now.groupBy("_part").agg(
            F.sum("_bytes").alias("bytes"),
            *[f(k).alias(f"{k}_{n}") for k in keys.values() for n, f in (("low", F.min), ("high", F.max))]).collect()
        larger = {}
        for own in widths:
            x = parts[own["_part"]]
            if x.shards > 1 and own["bytes"]:
                axis, k = max(enumerate(keys.values()), key=lambda i: own[f"{i[1]}_high"] - own[f"{i[1]}_low"])
                larger[own["_part"]] = _Part(x.shards, axis, own[f"{k}_low"], own[f"{k}_high"],
                                             goal=own["bytes"] * (x.shards // 2) / x.shards)
        if not larger:
            break
        _split(now, key, larger)
        # A part keeps its first shards; the rows above the cut become the part that starts after them.
        cuts = _small_table(now, "_part int, _axis int, _cut bigint, _upper int",
                            [(p, x.axis, x.cut, p + x.shards // 2) for p, x in larger.items()])
        now = (now.join(F.broadcast(cuts), "_part", "left")
               .withColumn("_part", F.when(key > F.col("_cut"), F.col("_upper")).otherwise(F.col("_part")))
               .drop("_axis", "_cut", "_upper"))
        for p, x in larger.items():
            parts[p + x.shards // 2], parts[p] = _Part(x.shards - x.shards // 2), _Part(x.shards // 2)
    placed = now.select(*columns, "_tie", F.col("_part").alias("shard"))
    return _with_slots(placed, columns)


def _with_slots(placed: DataFrame, columns: list[str]) -> DataFrame:
    """Numbers each shard's rows: inside small hashed buckets, then shifted by the buckets before."""
    largest = placed.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    buckets = largest // ROWS_PER_BUCKET + 1
    placed = placed.withColumn("_bucket", F.expr(f"pmod(_tie, {buckets}L)"))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (placed.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")))
    order = Window.partitionBy("shard", "_bucket").orderBy("_tie")
    return (placed.withColumn("_place", F.row_number().over(order)).join(shifts, ["shard", "_bucket"])
            .select(*columns, "shard", (F.col("_before") + F.col("_place") - 1).alias("slot")))
