"""Labelled training texts from a CSV file with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from danmuflow.functions.ranking import global_row_number

LABELED_CSV = T.StructType([
    T.StructField("evaluation", T.StringType()),
    T.StructField("label", T.StringType()),
])


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, evaluation, label)`` with ``line_no`` the record's position from 1.

    Quoted fields may hold commas, doubled quotes and line breaks; empty fields
    are read as null. A header lacking a declared column fails before any data is
    read. Record order is file order, then order within the file.
    """
    header = spark.read.text(path).limit(1).first()
    names = [] if header is None else [c.strip().strip('"') for c in header[0].lstrip("﻿").split(",")]
    missing = [c for c in LABELED_CSV.fieldNames() if c not in names]
    if missing:
        raise ValueError(f"CSV header of {path} lacks columns {missing}")
    df = (spark.read.schema(LABELED_CSV)
          .option("header", True).option("multiLine", True).option("escape", '"')
          .option("encoding", "UTF-8").option("enforceSchema", False)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    ordered = df.withColumn("_file", F.input_file_name()).withColumn("_row", F.monotonically_increasing_id())
    numbered = global_row_number(ordered, [F.col("_file"), F.col("_row")], name="line_no")
    return numbered.select(F.col("line_no").cast("bigint"), "evaluation", "label")
