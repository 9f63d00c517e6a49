"""Streaming jobs over the stored tables, each read as a stream of files and run
until every file has arrived. Checkpoints and outputs go to a new folder below
the work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from danmuflow.operators.pages import video_episode_map
from danmuflow.operators.store import read_partitioned, write_partitioned
from danmuflow.session import run_dir
from danmuflow.sources import tables
from danmuflow.streaming import counts, ingest


def _table_path(data_dir: str, name: str) -> str:
    """A stream source path for one table: a glob that matches the table's file
    (or folder) only, since a file stream source lists paths below a pattern."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def stream_episode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running comment counts per title and episode over the arriving store."""
    out = run_dir(spark, "episode_counts")
    return counts.stream_episode_counts(spark, _table_path(data_dir, "danmu"), f"{out}/checkpoint",
                                        f"{out}/counts")


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running comment counts per title and UTC posting hour, late rows included."""
    out = run_dir(spark, "hourly_activity")
    return counts.stream_hourly_activity(spark, _table_path(data_dir, "danmu"), f"{out}/checkpoint",
                                         f"{out}/counts")


def stream_append_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous ingest of segment payloads; what it added is appended to the partitioned store at the end."""
    out = run_dir(spark, "segment_stream")
    added = ingest.stream_append_segments(
        spark, _table_path(data_dir, "barrage_segments"), video_episode_map(tables.pages(spark, data_dir)),
        tables.comments(spark, data_dir), f"{out}/checkpoint", f"{out}/staged", f"{out}/inserted")
    write_partitioned(added, f"{out}/store")
    return read_partitioned(spark, f"{out}/store")


STREAM_EPISODE_COUNTS_SQL = """
SELECT title_key, episode, count(*) AS n_comments FROM danmu GROUP BY title_key, episode
"""

STREAM_HOURLY_ACTIVITY_SQL = """
SELECT title_key, to_timestamp(CAST(floor(create_time / 3600) AS BIGINT) * 3600) AS hour_start,
       count(*) AS n_comments
FROM danmu GROUP BY 1, 2
"""
