"""Reusable sentiment reports: a Parquet table of reports keyed by a fingerprint
of each title's comments, the model and the report options.

The fingerprint is an aggregate (row count and two 64-bit hash sums of
``(id, content)`` as exact decimals), so it is computed with partial
aggregation and never needs a title's texts in one place. Unlike a hash of the
concatenated texts, it tells ``['ab', 'c']`` from ``['a', 'bc']``, and unlike
XOR, repeated rows do not cancel. Only titles whose fingerprint is missing
from the store are scored; their reports are appended.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from danmuflow.operators.sentiment import POSITIVE, sentiment_report

REPORT_SCHEMA = T.StructType([
    T.StructField("title_key", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("positive", T.DoubleType()),
    T.StructField("negative", T.DoubleType()),
    T.StructField("top_positive", T.ArrayType(T.StringType())),
    T.StructField("top_negative", T.ArrayType(T.StringType())),
])
REPORT_COLUMNS = ["title_key", "positive", "negative", "top_positive", "top_negative"]


def model_key(model: PipelineModel) -> str:
    """A digest of what a classifier does: models fitted alike have the same, in any session."""
    prep, counts, labels, bayes, _ = model.stages
    chars = np.array(counts.vocabulary)
    order = np.argsort(chars)
    parts = [prep.getStatement(), *labels.labels, *chars[order]]
    weights = np.column_stack([bayes.pi.toArray(), bayes.theta.toArray()[:, order]])
    return hashlib.sha256("\0".join(parts).encode() + weights.tobytes()).hexdigest()


def fingerprints(comments: DataFrame, key: str) -> DataFrame:
    """``(title_key, fingerprint)`` over each title's multiset of (id, content)."""
    h1 = F.xxhash64(F.col("id"), F.col("content")).cast("decimal(38,0)")
    h2 = F.hash(F.col("content"), F.col("id")).cast("decimal(38,0)")
    agg = comments.groupBy("title_key").agg(F.count(F.lit(1)).alias("_n"), F.sum(h1).alias("_h1"),
                                            F.sum(h2).alias("_h2"))
    return agg.select("title_key", F.sha2(F.concat_ws(":", F.lit(key), F.col("_n").cast("string"),
                                                      F.col("_h1").cast("string"), F.col("_h2").cast("string")),
                                          256).alias("fingerprint"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Readable reports of the store. Unreadable files and entries with missing
    fields are left out, so that those titles are computed again."""
    try:
        df = spark.read.schema(REPORT_SCHEMA).option("ignoreCorruptFiles", "true").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], REPORT_SCHEMA)
    ok = F.lit(True)
    for c in REPORT_SCHEMA.fieldNames():
        ok = ok & F.col(c).isNotNull()
    return df.where(ok)


def cached_sentiment_report(spark: SparkSession, comments: DataFrame, model: PipelineModel, store_path: str,
                            use_cache: bool = True, positive_label: str = POSITIVE) -> tuple[DataFrame, int]:
    """Reports for every title, reusing stored ones; returns them with the number
    of titles that had to be scored."""
    key = f"{model_key(model)}|positive={positive_label}"
    fp = fingerprints(comments, key)
    stored = read_store(spark, store_path)
    if use_cache:
        misses = fp.join(stored.select("title_key", "fingerprint"), ["title_key", "fingerprint"], "left_anti")
    else:
        misses = fp
    misses = misses.checkpoint(eager=True)
    n_misses = misses.count()
    if n_misses:
        todo = comments.join(misses.select("title_key"), "title_key", "left_semi")
        fresh = sentiment_report(todo, model).join(misses, "title_key")
        fresh.select(*REPORT_SCHEMA.fieldNames()).write.mode("append").parquet(store_path)
    result = (read_store(spark, store_path).join(fp, ["title_key", "fingerprint"], "left_semi")
              .dropDuplicates(["title_key"]).select(*REPORT_COLUMNS))
    return result, n_misses
