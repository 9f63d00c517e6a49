"""Read the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from danmuflow.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` and project it onto the declared schema.

    Missing columns fail early; extra columns are dropped; types are cast to the
    declared ones, so a file written with narrower types still reads alike.
    """
    schema = TABLES[name]
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return with_schema(df, schema)


def with_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` in its order and types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def content_mark(table: DataFrame) -> tuple:
    """Row count and a checksum of all values: a changed table gets another mark."""
    return tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first())


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "danmu")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "show_info")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "show_pages")


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "barrage_segments")


def labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rated_texts")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "videos")


def word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_words")
