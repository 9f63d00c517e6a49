"""Whole-table jobs over the corpus tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

Texts and token lists are returned as digests, so results stay small and can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from danmuflow.llm.bpe import encode_texts
from danmuflow.llm.contamination import find_contamination
from danmuflow.llm.kd_shards import kd_shards
from danmuflow.llm.license_scan import find_licences
from danmuflow.llm.near_duplicates import near_duplicate_classes
from danmuflow.llm.nearest import nearest_neighbours
from danmuflow.llm.repeated_passages import remove_repeats
from danmuflow.llm.secret_scan import KINDS, find_secrets
from danmuflow.llm.storage import stored
from danmuflow.llm.token_alignment import align_tokens, weigh_links
from danmuflow.llm.toxicity import fit_toxicity, score_toxicity
from danmuflow.llm.whitening import fit_whitening, whiten

TOXIC_FROM = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vocabulary_path() -> str:
    """The lower-casing vocabulary."""
    return tokenizer_path("word_bpe_49k.json")


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every embedding whose id is divisible by 20."""
    return nearest_neighbours(read_corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest id."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels that are not held out."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model, score="score").select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when strings of 400 bytes that occur again are removed."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + (s["end"] - s["start"]))
    return remove_repeats(docs, length=400).select(
        "doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that also stand in a benchmark item, ten or more in a row."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode_texts(docs, vocabulary_path(), decoded="decoded")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of eight shards of near-equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return kd_shards(rows, "size", ["doc_id", "n_chars"], shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of each known shape and all spans."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    entropy = KINDS[-1]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return find_secrets(docs).select(
        "doc_id", *[counted(kind).alias(f"n_{kind}") for kind in KINDS[:-1]],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != entropy)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document, and licence notices that it holds for the most part."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    named = F.filter("licences", lambda x: x["phrase"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    return find_licences(docs).select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda x: x["start"])).alias("first_word"),
        F.array_max(F.transform(named, lambda x: x["start"])).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda x: x["containment"])), F.lit(0.0)).alias("score"))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates along the 16 directions in which the embeddings vary most."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    fit = fit_whitening(vectors, components=16)
    explained = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return (whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, "i").alias("explained"), F.lit(fit.identity_error).alias("identity_error")))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens that two tokenizers make of every document are linked, and how common these links are."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    total = F.aggregate("links", F.lit(0).cast("long"), lambda n, x: n + x)
    aligned = stored(aligned.withColumns({"groups_sha256": digest, "n_links": total}).drop("groups"), "aligned")
    return weigh_links(aligned, pieces=32_000).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")
