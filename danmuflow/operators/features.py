"""Character features of labelled texts: vocabulary, label index, the seeded
split, and fixed-length id sequences with their inverse.

Characters are Unicode code points. The vocabulary and label index are small
dimension tables (at most one row per code point or label), so they are joined
by broadcast after a size check; texts are exploded to characters and gathered
back per text, whose groups are bounded by the text length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from danmuflow.functions.ranking import global_row_number

CHARS = r"(?s)."
SEED = 42
TEST_BUCKETS = 10
MAX_VOCABULARY = 2_000_000


def chars(text: Column) -> Column:
    """``array<string>`` of the code points of ``text``."""
    return F.regexp_extract_all(text, F.lit(CHARS), 0)


def last_chars(text: Column, n: int) -> Column:
    """The last ``n`` code points of ``text`` as an array."""
    a = chars(text)
    return F.slice(a, F.greatest(F.size(a) - n + 1, F.lit(1)), n)


def char_vocabulary(texts: DataFrame, column: str = "evaluation") -> DataFrame:
    """``(token, token_id)``: distinct code points numbered 1..n in code point order."""
    distinct = (texts.where(F.col(column).isNotNull())
                .select(F.explode(chars(F.col(column))).alias("token")).distinct())
    return global_row_number(distinct, [F.col("token")], name="token_id").select(
        "token", F.col("token_id").cast("int"))


def index_labels(labeled: DataFrame) -> DataFrame:
    """``(label, label_id)``: ids from 0 in order of first appearance (smallest id)."""
    first = labeled.where(F.col("label").isNotNull()).groupBy("label").agg(F.min("id").alias("_first"))
    return global_row_number(first, [F.col("_first")], name="label_id", start=0).select(
        "label", F.col("label_id").cast("int"))


def checked_broadcast(df: DataFrame, limit: int, what: str) -> DataFrame:
    n = df.count()
    if n > limit:
        raise ValueError(f"{what} has {n} rows; the broadcast limit is {limit}")
    return F.broadcast(df)


def train_test_split(labeled: DataFrame, seed: int = SEED, buckets: int = TEST_BUCKETS) -> DataFrame:
    """Adds ``split``: 'test' when the first 8 hex digits of md5('<seed>:<id>') are
    divisible by ``buckets``. Depends only on id and seed, never on partitioning."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string"))), 1, 8), 16, 10)
    return labeled.withColumn("split", F.when(h.cast("bigint") % buckets == 0, "test").otherwise("train"))


def encode_sequences(texts: DataFrame, vocabulary: DataFrame, max_len: int = 180, padding: str = "after",
                     unknown: str = "drop", column: str = "evaluation") -> DataFrame:
    """``(id, ids)``: each text as exactly ``max_len`` character ids.

    Unknown characters are dropped (``unknown="drop"``) or kept as 0
    (``"zero"``); a longer sequence keeps its tail; zeros pad ``"after"`` or
    ``"before"``.
    """
    if padding not in ("after", "before") or unknown not in ("drop", "zero"):
        raise ValueError("padding is 'after' or 'before'; unknown is 'drop' or 'zero'")
    vocab = checked_broadcast(vocabulary.select("token", "token_id"), MAX_VOCABULARY, "vocabulary")
    base = texts.where(F.col(column).isNotNull()).select("id", column)
    exploded = (base.select("id", F.posexplode_outer(chars(F.col(column))).alias("pos", "token"))
                .where(F.col("token").isNotNull()))
    how = "inner" if unknown == "drop" else "left"
    mapped = exploded.join(vocab, "token", how).select(
        "id", "pos", F.coalesce(F.col("token_id"), F.lit(0)).cast("int").alias("token_id"))
    seqs = mapped.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("pos", "token_id"))).alias("_s"))
    ids = F.transform(F.coalesce(F.col("_s"), F.array().cast("array<struct<pos:int,token_id:int>>")),
                      lambda x: x["token_id"])
    tail = F.slice(ids, F.greatest(F.size(ids) - max_len + 1, F.lit(1)), max_len)
    pad = F.array_repeat(F.lit(0), F.lit(max_len) - F.size(tail))
    padded = F.concat(tail, pad) if padding == "after" else F.concat(pad, tail)
    return base.select("id").join(seqs, "id", "left").select("id", padded.alias("ids"))


def decode_sequences(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(id, text)``: non-zero ids mapped back to characters, in order."""
    vocab = checked_broadcast(vocabulary.select("token", "token_id"), MAX_VOCABULARY, "vocabulary")
    exploded = (encoded.select("id", F.posexplode("ids").alias("pos", "token_id"))
                .where(F.col("token_id") != 0))
    pieces = (exploded.join(vocab, "token_id")
              .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("_p")))
    text = F.array_join(F.transform("_p", lambda x: x["token"]), "")
    return (encoded.select("id").join(pieces, "id", "left")
            .select("id", F.coalesce(text, F.lit("")).alias("text")))
