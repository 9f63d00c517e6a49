"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from danmuflow.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once and reads it back, so later steps neither repeat nor lose the work.

    The folder is new for every call and lies below ``spark.checkpoint.dir``.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


FILTER_BITS = 23


def flag_members(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """``df`` with a boolean that is true wherever ``keys`` holds the row's hash ``key``.

    The keys are sent as a bitmap of fixed size (2**17 longs), so the flag may also be true
    for other rows, the more so the more keys there are: it only spares work.
    """
    slot = F.col(key).bitwiseAND((1 << FILTER_BITS) - 1)
    bitmap = (keys.groupBy(F.shiftright(slot, 6).alias("_slot"))
              .agg(F.bit_or(F.expr(f"shiftleft(1L, int({key} & 63))")).alias("_bits")))
    return (df.withColumn("_slot", F.shiftright(slot, 6)).join(F.broadcast(bitmap), "_slot", "left")
            .withColumn(flag, F.expr(f"coalesce(shiftrightunsigned(_bits, int({key} & 63)) & 1, 0) = 1"))
            .drop("_slot", "_bits"))


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a number ``_row`` of its own for every row, written with it so that it never changes."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def without_rows(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The ``numbered`` rows whose number is not in ``gone``; only rows that may be in it are shuffled."""
    columns = [c for c in rows.columns if c != "_row"]
    gone = gone.select("_row").distinct().withColumn("_hash", F.xxhash64("_row"))
    marked = flag_members(rows.withColumn("_hash", F.xxhash64("_row")), gone, "_hash", "_maybe")
    kept = marked.where("_maybe").join(gone.select("_row"), "_row", "left_anti")
    return marked.where("not _maybe").select(columns).union(kept.select(columns))
