"""Running comment counts over a stream of stored comments.

No watermark is set: a comment is counted whenever it arrives, however late.
The state holds one row per (title, episode) or (title, hour), so it grows with
the number of groups, not with the number of comments. Each micro-batch's
updated counts are written to a folder named by the batch id; a batch that is
run again after a failure overwrites its own folder with the same rows, and the
final table keeps each group's row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from danmuflow.functions.timeutil import hour_start_utc
from danmuflow.schemas import COMMENTS


def comment_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(COMMENTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _write_updates(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
    return write


def run_counts(stream: DataFrame, keys: list, checkpoint: str, out_dir: str) -> None:
    """Runs the running count of ``stream`` grouped by ``keys`` until the source
    has no more data."""
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_comments"))
    query = (counts.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_write_updates(out_dir))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def latest_counts(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The final counts: per group, the row of the latest batch that updated it."""
    rows = spark.read.parquet(out_dir)
    return rows.groupBy(*keys).agg(F.max_by("n_comments", "batch").alias("n_comments"))


def stream_episode_counts(spark: SparkSession, source: str, checkpoint: str, out_dir: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Running comments per title and episode; returns the counts so far."""
    stream = comment_stream(spark, source, files_per_trigger)
    run_counts(stream, ["title_key", "episode"], checkpoint, out_dir)
    return latest_counts(spark, out_dir, ["title_key", "episode"])


def stream_hourly_activity(spark: SparkSession, source: str, checkpoint: str, out_dir: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Running comments per title and UTC posting hour, late rows included."""
    stream = comment_stream(spark, source, files_per_trigger).withColumn(
        "hour_start", hour_start_utc("create_time"))
    run_counts(stream, ["title_key", "hour_start"], checkpoint, out_dir)
    return latest_counts(spark, out_dir, ["title_key", "hour_start"])
