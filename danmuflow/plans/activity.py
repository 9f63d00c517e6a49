"""Activity reports over the whole comment store, one result for every title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from danmuflow.operators import activity, filters
from danmuflow.session import run_dir
from danmuflow.sources.export import export_json, read_export
from danmuflow.sources.tables import comments

# Report parameters used by the named jobs.
TZ = "UTC"
FOCUS_TITLE_KEY = "星河回响_第2季"
FOCUS_EPISODE = 1
RANGE_START = "2023-08-01"
RANGE_END = "2023-08-31"


def count_per_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per title and episode."""
    return activity.count_per_episode(comments(spark, data_dir))


COUNT_PER_EPISODE_SQL = """
SELECT title_key, episode, count(*) AS n_comments
FROM danmu GROUP BY title_key, episode
"""


def avg_length_per_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean comment length in code points per title and episode."""
    return activity.avg_length_per_episode(comments(spark, data_dir))


AVG_LENGTH_PER_EPISODE_SQL = """
SELECT title_key, episode, avg(length(content)) AS avg_length
FROM danmu GROUP BY title_key, episode
"""


def episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean length per title and episode in one result."""
    return activity.episode_summary(comments(spark, data_dir))


EPISODE_SUMMARY_SQL = """
SELECT title_key, episode, count(*) AS n_comments, avg(length(content)) AS avg_length
FROM danmu GROUP BY title_key, episode
"""


def list_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct commented episodes per title, ascending."""
    return activity.list_episodes(comments(spark, data_dir))


LIST_EPISODES_SQL = """
SELECT DISTINCT title_key, episode FROM danmu ORDER BY title_key, episode
"""


def daily_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per title and local posting date."""
    return activity.daily_distribution(comments(spark, data_dir), tz=TZ)


DAILY_DISTRIBUTION_SQL = """
SELECT title_key, CAST(make_timestamp(create_time * 1000000) AS DATE) AS date, count(*) AS n_comments
FROM danmu GROUP BY 1, 2
"""


def hourly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per title and local hour, all 24 hours."""
    return activity.hourly_distribution(comments(spark, data_dir), tz=TZ)


HOURLY_DISTRIBUTION_SQL = """
WITH c AS (
  SELECT title_key, CAST(hour(make_timestamp(create_time * 1000000)) AS INTEGER) AS hour FROM danmu),
grid AS (
  SELECT t.title_key, CAST(h.range AS INTEGER) AS hour
  FROM (SELECT DISTINCT title_key FROM danmu) t, range(24) h)
SELECT g.title_key, g.hour, count(c.hour) AS n_comments
FROM grid g LEFT JOIN c ON c.title_key = g.title_key AND c.hour = g.hour
GROUP BY g.title_key, g.hour
"""


def weekday_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per title and local weekday, Monday first, all seven days."""
    return activity.weekday_distribution(comments(spark, data_dir), tz=TZ)


WEEKDAY_DISTRIBUTION_SQL = """
WITH c AS (
  SELECT title_key, CAST(isodow(make_timestamp(create_time * 1000000)) - 1 AS INTEGER) AS weekday FROM danmu),
grid AS (
  SELECT t.title_key, CAST(d.range AS INTEGER) AS weekday
  FROM (SELECT DISTINCT title_key FROM danmu) t, range(7) d)
SELECT g.title_key, g.weekday,
       ['周一', '周二', '周三', '周四', '周五', '周六', '周日'][g.weekday + 1] AS label,
       count(c.weekday) AS n_comments
FROM grid g LEFT JOIN c ON c.title_key = g.title_key AND c.weekday = g.weekday
GROUP BY g.title_key, g.weekday
"""


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 7 x 24 grid of comments per title, local weekday and hour."""
    return activity.weekday_hour_matrix(comments(spark, data_dir), tz=TZ)


WEEKDAY_HOUR_MATRIX_SQL = """
WITH c AS (
  SELECT title_key,
         CAST(isodow(make_timestamp(create_time * 1000000)) - 1 AS INTEGER) AS weekday,
         CAST(hour(make_timestamp(create_time * 1000000)) AS INTEGER) AS hour
  FROM danmu),
grid AS (
  SELECT t.title_key, CAST(d.range AS INTEGER) AS weekday, CAST(h.range AS INTEGER) AS hour
  FROM (SELECT DISTINCT title_key FROM danmu) t, range(7) d, range(24) h)
SELECT g.title_key, g.weekday,
       ['周一', '周二', '周三', '周四', '周五', '周六', '周日'][g.weekday + 1] AS label,
       g.hour, count(c.hour) AS n_comments
FROM grid g LEFT JOIN c ON c.title_key = g.title_key AND c.weekday = g.weekday AND c.hour = g.hour
GROUP BY g.title_key, g.weekday, g.hour
"""


def playback_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty one-minute playback bins per title and episode, zeros included."""
    return activity.playback_histogram(comments(spark, data_dir))


PLAYBACK_HISTOGRAM_SQL = """
WITH c AS (
  SELECT title_key, episode, CAST(least(floor(time_offset / 60000), 29) AS INTEGER) AS minute
  FROM danmu WHERE time_offset BETWEEN 0 AND 1800000),
grid AS (
  SELECT e.title_key, e.episode, CAST(m.range AS INTEGER) AS minute
  FROM (SELECT DISTINCT title_key, episode FROM danmu) e, range(30) m)
SELECT g.title_key, g.episode, g.minute, count(c.minute) AS n_comments
FROM grid g LEFT JOIN c ON c.title_key = g.title_key AND c.episode = g.episode AND c.minute = g.minute
GROUP BY g.title_key, g.episode, g.minute
"""


def playback_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per playback minute, no upper limit, per title and episode."""
    return activity.playback_minutes(comments(spark, data_dir))


PLAYBACK_MINUTES_SQL = """
SELECT title_key, episode, CAST(floor(time_offset / 60000) AS BIGINT) AS minute, count(*) AS n_comments
FROM danmu GROUP BY 1, 2, 3
"""


def peak_playback_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest playback minutes of each episode."""
    return activity.peak_playback_minutes(comments(spark, data_dir), k=3)


PEAK_PLAYBACK_MINUTES_SQL = """
WITH m AS (
  SELECT title_key, episode, CAST(floor(time_offset / 60000) AS BIGINT) AS minute, count(*) AS n_comments
  FROM danmu GROUP BY 1, 2, 3),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY title_key, episode
                                    ORDER BY n_comments DESC, minute ASC) AS INTEGER) AS rank
  FROM m)
SELECT title_key, episode, rank, minute, n_comments FROM r WHERE rank <= 3
"""


def filter_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments of one title and episode."""
    return filters.filter_episode(comments(spark, data_dir), FOCUS_TITLE_KEY, FOCUS_EPISODE)


FILTER_EPISODE_SQL = f"""
SELECT id, title_key, episode, time_offset, create_time, content
FROM danmu WHERE title_key = '{FOCUS_TITLE_KEY}' AND episode = {FOCUS_EPISODE}
"""


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments posted from local midnight of the start date to that of the end date."""
    return filters.filter_time_range(comments(spark, data_dir), RANGE_START, RANGE_END, TZ)


FILTER_TIME_RANGE_SQL = f"""
SELECT id, title_key, episode, time_offset, create_time, content FROM danmu
WHERE create_time BETWEEN epoch(TIMESTAMP '{RANGE_START} 00:00:00') AND epoch(TIMESTAMP '{RANGE_END} 00:00:00')
"""


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments posted on whole local days from the start date to the end date."""
    return filters.filter_date_range(comments(spark, data_dir), RANGE_START, RANGE_END, TZ)


FILTER_DATE_RANGE_SQL = f"""
SELECT id, title_key, episode, time_offset, create_time, content FROM danmu
WHERE CAST(make_timestamp(create_time * 1000000) AS DATE) BETWEEN DATE '{RANGE_START}' AND DATE '{RANGE_END}'
"""


def comment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-empty comment texts that text analysis reads."""
    return filters.comment_texts(comments(spark, data_dir))


COMMENT_TEXTS_SQL = """
SELECT id, title_key, episode, content FROM danmu WHERE length(content) > 0
"""


def export_episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The episode summary exported as JSON records under display names, read back."""
    path = f"{run_dir(spark, 'export')}/episode_summary"
    export_json(activity.episode_summary(comments(spark, data_dir)), path)
    return read_export(spark, path, "title_key STRING, `集数` INT, `弹幕数量` BIGINT, `平均长度` DOUBLE")


EXPORT_EPISODE_SUMMARY_SQL = """
SELECT title_key, episode AS "集数", count(*) AS "弹幕数量", avg(length(content)) AS "平均长度"
FROM danmu GROUP BY title_key, episode
"""


def activity_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments by hour, weekday and playback minute of every title, for the chosen dates."""
    return activity.activity_dashboard(comments(spark, data_dir), RANGE_START, RANGE_END, tz=TZ)


ACTIVITY_DASHBOARD_SQL = """
WITH k AS (
  SELECT title_key, to_timestamp(create_time) AT TIME ZONE 'UTC' AS t, time_offset FROM danmu
  WHERE create_time >= epoch(TIMESTAMP '2023-08-01') AND create_time < epoch(TIMESTAMP '2023-09-01')),
g AS (
  SELECT 'hour' AS chart, unnest(range(24)) AS bucket
  UNION ALL SELECT 'weekday', unnest(range(7))
  UNION ALL SELECT 'playback', unnest(range(30))),
c AS (
  SELECT title_key, 'hour' AS chart, hour(t) AS bucket FROM k
  UNION ALL SELECT title_key, 'weekday', isodow(t) - 1 FROM k
  UNION ALL SELECT title_key, 'playback', least(time_offset // 60000, 29) FROM k WHERE time_offset BETWEEN 0 AND 1800000),
n AS (SELECT title_key, chart, bucket, count(*) AS n_comments FROM c GROUP BY ALL)
SELECT t.title_key, g.chart, CAST(g.bucket AS INTEGER) AS bucket, coalesce(n.n_comments, 0) AS n_comments
FROM (SELECT DISTINCT title_key FROM k) t CROSS JOIN g
LEFT JOIN n ON n.title_key = t.title_key AND n.chart = g.chart AND n.bucket = g.bucket
"""


def episode_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per playback minute relative to the opening minute of the episode."""
    return activity.episode_retention(comments(spark, data_dir))


EPISODE_RETENTION_SQL = """
WITH m AS (
  SELECT title_key, episode, time_offset // 60000 AS minute, count(*) AS n_comments
  FROM danmu WHERE time_offset >= 0 GROUP BY ALL)
SELECT m.*, m.n_comments / o.n_comments AS retention
FROM m LEFT JOIN m o ON o.title_key = m.title_key AND o.episode = m.episode AND o.minute = 0
"""
