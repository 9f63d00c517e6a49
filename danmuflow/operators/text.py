"""Text analytics on comments: dictionary tokenization, token filtering, word
counts and top words per title or episode, exact and approximate.

Tokenizing needs a longest-match scan over a word list, which Spark's built-in
functions cannot express, so it runs as an Arrow-batched pandas UDF over the
comment table with the lexicon broadcast once per executor. Everything after it
(filtering, counting, ranking) stays in built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from danmuflow.functions.ranking import top_n_per_group
from danmuflow.functions.segmenter import build_index, segment
from danmuflow.operators.text_functions import Load, with_text_result
from danmuflow.session import written
from danmuflow.sources.tables import content_mark

# Words of a lexicon that is sent to every executor, at most: some hundred megabytes there.
SENT_WORDS = 500_000
WORD_START = r"^[\p{L}\p{N}_]"


_INDEXES: dict = {}


def lexicon_index(lexicon: DataFrame):
    """Broadcast handle of the lexicon's segmentation index.

    The handle is reused within one application while the words stay the same, so
    several reports over one lexicon ship it to the executors once.
    """
    spark = lexicon.sparkSession
    key = (spark.sparkContext.applicationId, *content_mark(lexicon.select("word")))
    if key not in _INDEXES:
        _INDEXES[key] = _build_index(lexicon)
    return _INDEXES[key]


def _build_index(lexicon: DataFrame):
    words = lexicon.select("word").where(F.col("word").isNotNull()).distinct()
    index = build_index(r[0] for r in words.toLocalIterator())
    return lexicon.sparkSession.sparkContext.broadcast(index)


def lexicon_segmenter(lexicon: DataFrame) -> Load:
    """The segmenter that cuts texts into the longest words of ``lexicon``."""
    index = lexicon_index(lexicon)
    return lambda: lambda texts: [segment(text, index.value) for text in texts]


def word_scorer(lexicon: DataFrame, scores: DataFrame) -> Load:
    """Scores a text by its words: the sum of ``scores.score`` over the words of ``scores`` found in it.

    Texts are cut by both word lists together, so a scored word counts only where it is the longest
    match. ``scores`` is a word list kept by hand and is sent to every executor.
    """
    index = lexicon_index(lexicon.select("word").union(scores.select("word")))
    known = scores.sparkSession.sparkContext.broadcast(
        {word: score for word, score in scores.where("score <> 0").select("word", "score").toLocalIterator()})
    return lambda: lambda texts: [sum(known.value.get(word, 0) for word in segment(text, index.value)) for text in texts]


def labels_of(scorer: Load) -> Load:
    """A sentiment model from a scorer: ``positive`` above 0, ``negative`` below, ``neutral`` at 0."""
    def load():
        score = scorer()
        return lambda texts: ["positive" if s > 0 else "negative" if s < 0 else "neutral" for s in score(texts)]
    return load


def tokenize(comments: DataFrame, words: DataFrame | Load, keep: Sequence[str] = ()) -> DataFrame:
    """``(id, *keep, pos, token)``: one row per token, ``pos`` from 0.

    ``words`` is a lexicon, or a caller's own segmenter that gives a list of tokens for each text
    (see ``text_functions``). A lexicon is sent to every executor if it has at most ``SENT_WORDS``
    words, and joined with the texts otherwise.
    """
    rows = comments.select("id", *keep, "content")
    if isinstance(words, DataFrame) and words.count() > SENT_WORDS:
        cut = cut_by_join(rows, words)
    else:
        cut = with_text_result(rows, lexicon_segmenter(words) if isinstance(words, DataFrame) else words, "_t", "array<string>")
    # The outer explode keeps the optimizer from inferring a filter on the
    # token array and pushing it below the repartition, which would run the
    # segmenter twice; rows of texts without tokens are dropped right after.
    return (cut.select("id", *keep, F.posexplode_outer("_t").alias("pos", "token"))
            .where(F.col("token").isNotNull())
            .withColumn("pos", F.col("pos").cast("int")))


def cut_by_join(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``rows`` with the tokens ``_t`` of ``content``, for a lexicon of any size.

    Every distinct text is taken apart into all its pieces that are as long as some word. A join with
    the lexicon tells which of them are words, and the text is then cut with those alone.
    """
    words = lexicon.where(F.length("word") > 0).select("word").distinct()
    lengths = [r[0] for r in words.select(F.length("word")).distinct().collect()]
    texts = written(rows.where(F.length("content") > 0).select("content").distinct()
                    .withColumn("text", F.monotonically_increasing_id()), "texts")
    chars = texts.select("text", F.regexp_extract_all("content", F.lit("(?s)."), 0).alias("chars"))
    pieces = F.array(*[F.when(F.col("i") + n - 1 <= F.size("chars"), F.array_join(F.slice("chars", F.col("i"), n), "")) for n in lengths])
    held = (chars.select("text", "chars", F.explode(F.sequence(F.lit(1), F.size("chars"))).alias("i"))
            .select("text", F.explode(pieces).alias("word")).where(F.col("word").isNotNull()).distinct()
            .join(words, "word").groupBy("text").agg(F.collect_set("word").alias("words"))) if lengths else None

    @F.pandas_udf("array<string>")
    def cut(contents: pd.Series, own: pd.Series) -> pd.Series:
        return pd.Series([segment(text, build_index(w)) for text, w in zip(contents, own)])

    known = texts.join(held, "text", "left") if held is not None else texts.withColumn("words", F.lit(None).cast("array<string>"))
    tokens = known.select("content", cut("content", F.coalesce("words", F.array().cast("array<string>"))).alias("_t"))
    return rows.join(tokens, "content")


def stop_words(lexicon: DataFrame) -> DataFrame:
    return lexicon.where(F.col("stop")).select(F.col("word").alias("token")).distinct()


def filter_tokens(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Drops lexicon stop words and tokens whose first character is not a letter,
    number or underscore."""
    kept = tokens.where(F.col("token").rlike(WORD_START))
    return kept.join(stop_words(lexicon), "token", "left_anti").select(*tokens.columns)


def word_counts(tokens: DataFrame, by: Sequence[str], min_len: int = 2) -> DataFrame:
    """``(by..., word, n)`` for tokens of at least ``min_len`` code points."""
    return (tokens.where(F.length("token") >= min_len)
            .groupBy(*by, F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n")))


def top_words(tokens: DataFrame, by: Sequence[str], n: int = 100, min_len: int = 2) -> DataFrame:
    """The ``n`` most frequent words per group, ties to the smaller word."""
    counts = word_counts(tokens, by, min_len)
    ranked = top_n_per_group(counts, by, [F.desc("n"), F.asc("word")], n)
    return ranked.select(*by, F.col("rank").cast("int"), "word", "n")


def approx_top_words(tokens: DataFrame, by: Sequence[str], n: int = 100, min_len: int = 2) -> DataFrame:
    """``top_words`` for callers that allow small errors; it makes none.

    A sketch of fixed size would miss frequent words of a large, flat vocabulary.
    Counts are combined before the shuffle, so counting every word costs little more.
    """
    return top_words(tokens, by, n, min_len)


def approx_distinct_texts(comments: DataFrame, by: Sequence[str] = ("title_key", "episode"),
                          rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct texts per group."""
    return comments.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("content", rsd).alias("n_texts"))


def approx_playback_quantiles(comments: DataFrame, by: Sequence[str] = ("title_key", "episode"),
                              accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of offsets."""
    q = F.percentile_approx("time_offset", [0.5, 0.9], accuracy)
    return (comments.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select(*by, "n_rows", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))
