"""Continuous ingest of comment segment payloads into the comment store.

Segments arrive in any order and any number of micro-batches, yet the first-gap
rule and the choice of fetch depend on every segment of a video. Each
micro-batch therefore (1) parses its payloads and stages them in a table
partitioned by batch id and by a hash of the video id, and (2) recomputes the
inserted comments of every (title, episode) it touched and writes them, with the
list of touched groups, under its batch id. Only the partitions that hold videos
of these groups are read again, and no payload is parsed twice. A group's comments are those of the last batch that
touched it, also when that batch left it none. When every row has arrived, the
output equals the batch ingest over the whole table.

New ids come from a range reserved for the micro-batch (``2**32`` ids per
batch above the store's largest id), so rows recomputed by a later batch never
reuse an id still held by another group. A batch run again after a failure
rewrites its staged rows, its groups and their comments with the same rows, so a restart
neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from danmuflow.operators import segments as S
from danmuflow.operators import store as ST
from danmuflow.schemas import COMMENTS, SEGMENTS

IDS_PER_BATCH = 1 << 32
VIDEO_PARTS = 64


def video_part() -> Column:
    """The part of the staged segments that holds a video."""
    return F.pmod(F.hash("video_id"), F.lit(VIDEO_PARTS))


def stage(batch: DataFrame, path: str) -> None:
    """Writes a batch's parsed segments by video; a part with a large share of them is split over several files."""
    (S.with_items(batch).withColumn("part", video_part()).hint("rebalance", "part")
     .write.mode("overwrite").partitionBy("part").parquet(path))


def staged_segments(spark: SparkSession, staged_dir: str, videos: DataFrame, last_batch: int) -> DataFrame:
    """All parsed segments of ``videos`` staged up to ``last_batch``; the parts of other videos are not read."""
    parts = [r[0] for r in videos.select(video_part()).distinct().collect()]
    parsed = S.with_items(spark.createDataFrame([], SEGMENTS)).schema
    schema = T.StructType([*parsed.fields, T.StructField("batch", T.LongType()), T.StructField("part", T.IntegerType())])
    return (spark.read.schema(schema).parquet(staged_dir)
            .where((F.col("batch") <= last_batch) & F.col("part").isin(parts)).select(*parsed.names)
            .join(videos, "video_id", "left_semi"))


def _process(spark: SparkSession, video_map: DataFrame, store: DataFrame, base_id: int,
             staged_dir: str, out_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        stage(batch, f"{staged_dir}/batch={batch_id}")
        touched = (spark.read.parquet(f"{staged_dir}/batch={batch_id}").select("video_id").distinct()
                   .join(video_map, "video_id").select("title_key", "episode").distinct())
        videos = video_map.join(touched, ["title_key", "episode"], "left_semi").select("video_id")
        staged = staged_segments(spark, staged_dir, videos, batch_id)
        items = ST.keyed_batch(S.batch_items(staged), video_map)
        stored = store.join(touched, ["title_key", "episode"], "left_semi")
        new = ST.append_comments(items, stored, base_id + batch_id * IDS_PER_BATCH)
        new.write.mode("overwrite").parquet(f"{out_dir}/comments/batch={batch_id}")
        touched.write.mode("overwrite").parquet(f"{out_dir}/groups/batch={batch_id}")
    return process


def stream_append_segments(spark: SparkSession, source: str, video_map: DataFrame, store: DataFrame,
                           checkpoint: str, staged_dir: str, out_dir: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Runs the ingest until the source has no more data; returns the comments
    inserted so far. ``video_map`` maps video ids to title keys and episodes."""
    reader = spark.readStream.schema(SEGMENTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)
    base_id = ST.max_id(store) + 1
    vmap = video_map.select("video_id", "title_key", "episode").checkpoint(eager=True)
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(_process(spark, vmap, store, base_id, staged_dir, out_dir))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_inserted(spark, out_dir)


def read_inserted(spark: SparkSession, out_dir: str) -> DataFrame:
    """The comments inserted so far: those of each group's last batch."""
    batch = T.StructField("batch", T.LongType())
    group = [f for f in COMMENTS.fields if f.name in ("title_key", "episode")]
    last = (spark.read.schema(T.StructType([*group, batch])).parquet(f"{out_dir}/groups")
            .groupBy("title_key", "episode").agg(F.max("batch").alias("batch")))
    return (spark.read.schema(T.StructType([*COMMENTS.fields, batch])).parquet(f"{out_dir}/comments")
            .join(last, ["title_key", "episode", "batch"], "left_semi").select(*COMMENTS.names))
