"""Comment activity: counts and lengths per episode, posting-time distributions and
playback-position histograms.

Every report groups by ``by`` (default ``title_key``) so that one job covers all
titles. Aggregates are hash aggregates with a map-side partial step, so a title
holding a large share of the rows costs no more than its partial counts. Dense
reports (every hour, weekday or minute listed) first count the buckets that
occur, then fill the grid per group from a map of at most the grid size; no
cross join with the grid is made.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from danmuflow.functions.ranking import top_n_per_group
from danmuflow.functions.timeutil import local_ts, weekday_label
from danmuflow.operators.filters import filter_date_range, filter_episode, filter_time_range

BY = ("title_key",)


def _episode(df: DataFrame, episode) -> DataFrame:
    return filter_episode(df, episode=episode)


def count_per_episode(comments: DataFrame, episode=None, by: Sequence[str] = BY) -> DataFrame:
    """``(by..., episode, n_comments)``: rows per episode; absent episodes give no row."""
    return (_episode(comments, episode).groupBy(*by, "episode")
            .agg(F.count(F.lit(1)).alias("n_comments")))


def avg_length_per_episode(comments: DataFrame, episode=None, by: Sequence[str] = BY) -> DataFrame:
    """``(by..., episode, avg_length)``: mean length in code points, empty texts as 0."""
    return (_episode(comments, episode).groupBy(*by, "episode")
            .agg(F.avg(F.length("content")).alias("avg_length")))


def episode_summary(comments: DataFrame, episode=None, by: Sequence[str] = BY) -> DataFrame:
    """Count and mean length per episode from one aggregate over one scan."""
    return (_episode(comments, episode).groupBy(*by, "episode")
            .agg(F.count(F.lit(1)).alias("n_comments"),
                 F.coalesce(F.avg(F.length("content")), F.lit(0.0)).alias("avg_length")))


def list_episodes(comments: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Distinct episodes with comments, ascending within each group."""
    return comments.select(*by, "episode").distinct().orderBy(*by, "episode")


def daily_distribution(comments: DataFrame, tz: str = "UTC", by: Sequence[str] = BY) -> DataFrame:
    """Comments per local posting date; dates without comments are absent."""
    return (comments.groupBy(*by, F.to_date(local_ts("create_time", tz)).alias("date"))
            .agg(F.count(F.lit(1)).alias("n_comments")))


def dense_counts(df: DataFrame, group_cols: Sequence[str], bucket: Column, n_buckets: int,
                 bucket_name: str) -> DataFrame:
    """Row counts per group and bucket ``0 .. n_buckets-1``, zeros included.

    Only groups with at least one row appear. ``bucket`` must lie in range.
    """
    sparse = (df.groupBy(*group_cols, bucket.cast("int").alias("_b"))
              .agg(F.count(F.lit(1)).alias("_n")))
    per_group = sparse.groupBy(*group_cols).agg(
        F.map_from_entries(F.collect_list(F.struct("_b", "_n"))).alias("_m"))
    grid = F.transform(F.sequence(F.lit(0), F.lit(n_buckets - 1)),
                       lambda b: F.struct(b.alias("b"), F.coalesce(F.try_element_at("_m", b), F.lit(0)).alias("n")))
    return (per_group.select(*group_cols, F.inline(grid))
            .select(*group_cols, F.col("b").alias(bucket_name), F.col("n").cast("bigint").alias("n_comments")))


def _selected(comments: DataFrame, episode, start_date, end_date, tz: str) -> DataFrame:
    return filter_time_range(filter_episode(comments, episode=episode), start_date, end_date, tz)


def hourly_distribution(comments: DataFrame, tz: str = "UTC", by: Sequence[str] = BY,
                        dense: bool = True, episode=None, start_date=None, end_date=None) -> DataFrame:
    """Comments per local hour of day; with ``dense`` all 24 hours per group.

    ``episode`` and the dates optionally restrict the rows first, dates by the
    rules of ``filter_time_range``.
    """
    comments = _selected(comments, episode, start_date, end_date, tz)
    hour = F.hour(local_ts("create_time", tz))
    if not dense:
        return comments.groupBy(*by, hour.alias("hour")).agg(F.count(F.lit(1)).alias("n_comments"))
    return dense_counts(comments, by, hour, 24, "hour")


def weekday_distribution(comments: DataFrame, tz: str = "UTC", by: Sequence[str] = BY,
                         dense: bool = True, episode=None, start_date=None, end_date=None) -> DataFrame:
    """Comments per local weekday, 0 = Monday, labelled; with ``dense`` all 7 days.

    ``episode`` and the dates optionally restrict the rows first.
    """
    comments = _selected(comments, episode, start_date, end_date, tz)
    wd = F.weekday(local_ts("create_time", tz))
    if dense:
        out = dense_counts(comments, by, wd, 7, "weekday")
    else:
        out = comments.groupBy(*by, wd.alias("weekday")).agg(F.count(F.lit(1)).alias("n_comments"))
    return out.select(*by, "weekday", weekday_label(F.col("weekday")).alias("label"), "n_comments")


def weekday_hour_matrix(comments: DataFrame, tz: str = "UTC", by: Sequence[str] = BY) -> DataFrame:
    """The full 7 x 24 grid of comments per local weekday and hour."""
    ts = local_ts("create_time", tz)
    cell = F.weekday(ts) * 24 + F.hour(ts)
    grid = dense_counts(comments, by, cell, 168, "_cell")
    return grid.select(*by,
                       (F.col("_cell") / 24).cast("int").alias("weekday"),
                       weekday_label((F.col("_cell") / 24).cast("int")).alias("label"),
                       (F.col("_cell") % 24).cast("int").alias("hour"),
                       "n_comments")


def playback_histogram(comments: DataFrame, n: int = 30, width_ms: int = 60000,
                       by: Sequence[str] = BY, episode=None) -> DataFrame:
    """``n`` bins of ``width_ms`` over ``[0, n*width_ms]``, the last bin closed.

    Every (group, episode) with any row gets ``n`` rows, even when all its
    offsets fall outside the range.
    """
    comments = _episode(comments, episode)
    t = F.col("time_offset")
    in_range = (t >= 0) & (t <= n * width_ms)
    bucket = F.when(in_range, F.least(F.floor(t / width_ms), F.lit(n - 1)))
    keys = [*by, "episode"]
    sparse = (comments.groupBy(*keys, bucket.cast("int").alias("_b"))
              .agg(F.count(F.lit(1)).alias("_n")))
    per_group = sparse.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.when(F.col("_b").isNotNull(), F.struct("_b", "_n")))).alias("_m"))
    grid = F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda b: F.struct(b.alias("minute"),
                                          F.coalesce(F.try_element_at("_m", b), F.lit(0)).cast("bigint").alias("n_comments")))
    return per_group.select(*keys, F.inline(grid))


def minute_of(offset: Column, width_ms: int = 60000) -> Column:
    """Playback minute, rounding toward negative infinity, in exact integer arithmetic."""
    return ((offset - F.pmod(offset, F.lit(width_ms))) / F.lit(width_ms)).cast("bigint")


def playback_minutes(comments: DataFrame, width_ms: int = 60000, by: Sequence[str] = BY) -> DataFrame:
    """Comments per playback minute with no upper limit and no zero rows."""
    return (comments.groupBy(*by, "episode", minute_of(F.col("time_offset"), width_ms).alias("minute"))
            .agg(F.count(F.lit(1)).alias("n_comments")))


def peak_playback_minutes(comments: DataFrame, k: int = 3, by: Sequence[str] = BY) -> DataFrame:
    """The ``k`` busiest playback minutes of each episode, ties to the earlier minute."""
    minutes = playback_minutes(comments, by=by)
    ranked = top_n_per_group(minutes, [*by, "episode"], [F.desc("n_comments"), F.asc("minute")], k)
    return ranked.select(*by, "episode", F.col("rank").cast("int"), "minute", "n_comments")


def activity_dashboard(comments: DataFrame, start_date=None, end_date=None, episode=None, tz: str = "UTC",
                       by: Sequence[str] = BY) -> DataFrame:
    """``(by..., chart, bucket, n_comments)``: comments by local hour (0-23), local weekday (0 is Monday) and
    playback minute (0-29), zeros included, for every group with comments on the chosen days.

    Every bucket is a counter of one aggregate, so one scan serves all charts and no grid is joined.
    """
    kept = filter_episode(filter_date_range(comments, start_date, end_date, tz), episode=episode)
    posted, t = local_ts("create_time", tz), F.col("time_offset")
    minute = F.when((t >= 0) & (t <= 30 * 60000), F.least(F.floor(t / 60000), F.lit(29)))
    rows = kept.select(*by, F.hour(posted).alias("hour"), F.weekday(posted).alias("weekday"), minute.alias("playback"))
    cells = [(chart, bucket) for chart, n in (("hour", 24), ("weekday", 7), ("playback", 30)) for bucket in range(n)]
    counted = rows.groupBy(*by).agg(*[F.count_if(F.col(chart) == bucket).alias(f"{chart}_{bucket}") for chart, bucket in cells])
    return counted.select(*by, F.inline(F.array(*[
        F.struct(F.lit(chart).alias("chart"), F.lit(bucket).alias("bucket"), F.col(f"{chart}_{bucket}").alias("n_comments"))
        for chart, bucket in cells])))


def episode_retention(comments: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """``(by..., episode, minute, n_comments, retention)``: comments per playback minute, and their ratio to
    those of minute 0, null where that has none. Offsets below 0 are left out."""
    minutes = playback_minutes(comments.where(F.col("time_offset") >= 0), by=by)
    opening = F.max(F.when(F.col("minute") == 0, F.col("n_comments"))).over(Window.partitionBy(*by, "episode"))
    return minutes.withColumn("retention", F.col("n_comments") / opening)


def playback_profile(comments: DataFrame, lengths: DataFrame, parts: int = 30) -> DataFrame:
    """``(title_key, episode, part, n_comments, share)``: comments in equal parts of an episode's running time.

    ``lengths`` holds ``(title_key, episode, length)`` in ms; episodes without a length are left out, and so
    are comments outside their video.
    """
    inside = F.col("time_offset").between(0, F.col("length"))
    part = F.when(inside, F.least(F.expr(f"time_offset * {parts} div length"), F.lit(parts - 1)))
    counts = (comments.join(lengths, ["title_key", "episode"])
              .groupBy("title_key", "episode", part.alias("part")).agg(F.count(F.lit(1)).alias("n")))
    known = F.struct("part", "n")
    grid = counts.groupBy("title_key", "episode").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("part").isNotNull(), known))).alias("by_part"),
        F.coalesce(F.sum(F.when(F.col("part").isNotNull(), F.col("n"))), F.lit(0)).alias("total"))
    n = F.coalesce(F.try_element_at("by_part", F.col("part").cast("bigint")), F.lit(0))
    return (grid.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
            .select("title_key", "episode", "part", n.alias("n_comments"),
                    F.when(F.col("total") > 0, n / F.col("total")).otherwise(0.0).alias("share")))
