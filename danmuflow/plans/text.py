"""Word and text reports over the whole comment store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from danmuflow.functions.timeutil import local_ts
from danmuflow.operators import text as ops
from danmuflow.operators.new_words import discover_words
from danmuflow.sources.tables import comments, lexicon


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment split into lexicon words, one row per token."""
    return ops.tokenize(comments(spark, data_dir), lexicon(spark, data_dir))


def filter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without stop words and punctuation-led tokens."""
    lex = lexicon(spark, data_dir)
    return ops.filter_tokens(ops.tokenize(comments(spark, data_dir), lex), lex)


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word cloud counts per title: kept words of two or more characters."""
    lex = lexicon(spark, data_dir)
    toks = ops.filter_tokens(ops.tokenize(comments(spark, data_dir), lex, keep=["title_key"]), lex)
    return ops.word_counts(toks, ["title_key"])


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent words of two or more characters per title."""
    toks = ops.tokenize(comments(spark, data_dir), lexicon(spark, data_dir), keep=["title_key"])
    return ops.top_words(toks, ["title_key"], 100)


def top_words_per_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent words per title and episode."""
    toks = ops.tokenize(comments(spark, data_dir), lexicon(spark, data_dir), keep=["title_key", "episode"])
    return ops.top_words(toks, ["title_key", "episode"], 100)


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 words per title within stated error bounds; every word is counted."""
    toks = ops.tokenize(comments(spark, data_dir), lexicon(spark, data_dir), keep=["title_key"])
    return ops.approx_top_words(toks, ["title_key"], 100)


def approx_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct texts per title and episode."""
    return ops.approx_distinct_texts(comments(spark, data_dir))


def approx_playback_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of playback position per episode."""
    return ops.approx_playback_quantiles(comments(spark, data_dir))


def discover_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slang that comments use as words but the lexicon lacks."""
    return discover_words(comments(spark, data_dir), lexicon(spark, data_dir))


def top_words_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent words per title and posting date (UTC)."""
    dated = comments(spark, data_dir).withColumn("date", F.to_date(local_ts("create_time")))
    toks = ops.tokenize(dated, lexicon(spark, data_dir), keep=["title_key", "date"])
    return ops.top_words(toks, ["title_key", "date"], 100)
