"""Declared schemas of every stored table and intermediate result."""

from pyspark.sql import types as T

COMMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title_key", T.StringType()),
    T.StructField("episode", T.IntegerType()),
    T.StructField("time_offset", T.LongType()),
    T.StructField("create_time", T.LongType()),
    T.StructField("content", T.StringType()),
])

CATALOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("nation", T.StringType()),
    T.StructField("popularity", T.StringType()),
    T.StructField("update_time", T.StringType()),
    T.StructField("introduction", T.StringType()),
])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

SEGMENTS = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("segment_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

LABELED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("evaluation", T.StringType()),
    T.StructField("label", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("freq", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("stop", T.BooleanType()),
])

WORD_SCORES = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("score", T.IntegerType()),  # above 0 for good, below 0 for bad; null while not rated
])

VIDEOS = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
])

TABLES = {
    "danmu": COMMENTS,
    "show_info": CATALOG,
    "show_pages": PAGES,
    "barrage_segments": SEGMENTS,
    "rated_texts": LABELED,
    "lexicon": LEXICON,
    "sentiment_words": WORD_SCORES,
    "videos": VIDEOS,
}
