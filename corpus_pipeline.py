"""Cleans a corpus and turns it into token ids, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go on, with the
columns of ``documents``; the last returns token ids. ``run`` writes each stage's result to the
session's shared work folder, so a lost executor never repeats an earlier stage.

Documents are judged row by row, whatever their ids: ids may be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from danmuflow.llm.bpe import encode_texts
from danmuflow.llm.contamination import find_contamination
from danmuflow.llm.near_duplicates import near_duplicate_classes
from danmuflow.llm.queries import TOXIC_FROM, held_out, read_corpus_table, vocabulary_path
from danmuflow.llm.secret_scan import find_secrets, redact
from danmuflow.llm.storage import numbered, stored, without_rows
from danmuflow.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    labels = read_corpus_table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model, score="_toxicity").where(F.col("_toxicity") < TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every near-duplicate class: the one with the smallest id, or any if none has an id."""
    rows = numbered(docs)
    classes = near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "text")).toDF("_row", "_class")
    copies = stored(classes.where("_row <> _class"), "copies")
    # A class is named by its first row, which need not be the one that stays.
    members = copies.union(copies.select("_class", "_class").distinct()).join(rows.select("_row", "doc_id"), "_row")
    stays = members.groupBy("_class").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row")).alias("_first"))
    return without_rows(rows, stored(members.join(stays.select("_first._row"), "_row", "left_anti").select("_row"), "gone"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    rows = numbered(docs)
    found = find_contamination(rows.select("_row", "text"), read_corpus_table(spark, data_dir, "benchmark"))
    return without_rows(rows, stored(found.where("n_hit > 0").select("_row"), "contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret and ``n_chars`` to match."""
    clean = find_secrets(docs, spans="_secrets").withColumn("text", redact("text", "_secrets"))
    changed = F.when(F.size("_secrets") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", changed).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs.select("doc_id", "lang", "source", "text"), vocabulary_path(), ids="ids").drop("text")


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("drop contaminated documents", drop_contaminated),
    ("redact secrets", redact_secrets),
    ("encode documents", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table below ``data_dir``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
