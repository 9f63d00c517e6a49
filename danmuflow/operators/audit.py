"""Checks of stored comments and crawled videos against what the pages list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from danmuflow.functions.keys import STORE_KEY, title_key, with_store_key
from danmuflow.operators.pages import accepted_pages, extract_episodes
from danmuflow.operators.segments import with_items
from danmuflow.operators.store import COMMENT_COLUMNS
from danmuflow.session import written

EPISODE = ["title_key", "episode"]
GRACE_MS = 1000  # running times are cut to whole seconds


def episode_lengths(video_map: DataFrame, videos: DataFrame) -> DataFrame:
    """``(title_key, episode, length)``: the longest known running time of an episode's videos, in ms."""
    return (video_map.join(videos.where("duration_ms > 0"), "video_id")
            .groupBy(*EPISODE).agg(F.max("duration_ms").alias("length")))


def listed_episodes(pages: DataFrame) -> DataFrame:
    """``(title_key, episode)`` of every episode that an accepted page lists."""
    return extract_episodes(accepted_pages(pages)).select(title_key("title").alias("title_key"), "episode").distinct()


def audit_comments(comments: DataFrame, catalog: DataFrame, listed: DataFrame, lengths: DataFrame) -> DataFrame:
    """Comments with the array ``reasons``: why each cannot be right, empty if nothing speaks against it.

    ``no_title``: neither catalog nor pages know the title key; ``no_episode``: the title's pages list other
    episodes only; ``outside_video``: before the start or after the end; ``no_time``: posted at no valid time;
    ``repeat``: a comment with a smaller id holds the same insert key.
    """
    titles = written(catalog.select(title_key("title").alias("title_key"), F.lit(False).alias("paged"))
                     .union(listed.select("title_key", F.lit(True)))
                     .groupBy("title_key").agg(F.max("paged").alias("paged")), "titles")
    episodes = written(listed.withColumn("listed", F.lit(True)).join(lengths, EPISODE, "full_outer"), "episodes")
    # Only keys held more than once are joined with the comments.
    repeated = written(with_store_key(comments).groupBy(*STORE_KEY)
                       .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-keys")
    rows = (with_store_key(comments).join(titles, "title_key", "left").join(episodes, EPISODE, "left")
            .join(repeated, STORE_KEY, "left"))
    faults = {
        "no_title": F.col("paged").isNull(),
        "no_episode": F.col("paged") & F.col("listed").isNull(),
        "outside_video": (F.col("time_offset") < 0) | (F.col("time_offset") >= F.col("length") + GRACE_MS),
        "no_time": F.col("create_time") <= 0,
        "repeat": F.col("id") > F.col("first"),
    }
    reasons = F.array_compact(F.array(*[F.when(found, name) for name, found in faults.items()]))
    return rows.select(*COMMENT_COLUMNS, reasons.alias("reasons"))


def crawl_backlog(video_map: DataFrame, segments: DataFrame) -> DataFrame:
    """``(video_id, title_key, episode, next_segment, reason)`` of every listed video not fetched to its end.

    ``next_segment`` is the first one without comments. It marks the end of the video, unless the video is
    ``new``, the segment was ``not_fetched`` or is ``unreadable``, or a later one has comments (``gap``).
    """
    place = ["video_id", "segment_no"]
    fetched = written(with_items(segments).groupBy(*place).agg(
        F.max(F.col("items").isNotNull()).alias("readable"),
        F.max(F.coalesce(F.size("items"), F.lit(0)) > 0).alias("filled")), "fetched")
    filled = fetched.where("filled and segment_no >= 0").select(*place)
    # The first gap is 0 or follows a filled segment, so no video's segments need to be gathered.
    after = filled.select("video_id", (F.col("segment_no") + 1).alias("segment_no"))
    gaps = (video_map.select("video_id", F.lit(0).alias("segment_no")).union(after).join(filled, place, "left_anti")
            .groupBy("video_id").agg(F.min("segment_no").alias("segment_no")))
    seen = fetched.groupBy("video_id").agg(F.max(F.when(F.col("filled"), F.col("segment_no"))).alias("last"), F.lit(True).alias("seen"))
    reason = (F.when(F.col("seen").isNull(), "new").when(F.col("readable").isNull(), "not_fetched")
              .when(~F.col("readable"), "unreadable").when(F.col("last") > F.col("segment_no"), "gap"))
    return (video_map.select("video_id", *EPISODE).join(gaps, "video_id").join(seen, "video_id", "left")
            .join(fetched.drop("filled"), place, "left")
            .select("video_id", *EPISODE, F.col("segment_no").cast("int").alias("next_segment"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
