"""Row selections on the comment store: by title and episode, by posting time and by
text. Time bounds are turned into epoch seconds once, so the comparison runs on
the raw ``create_time`` column and reaches the Parquet scan as a pushed filter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from danmuflow.functions.timeutil import local_midnight_epoch

ALL = "all"


def _is_all(value) -> bool:
    return value is None or (isinstance(value, str) and value.lower() == ALL)


def filter_episode(comments: DataFrame, title_key: str | None = None, episode=None) -> DataFrame:
    """Comments of one title (``None`` for every title) and one episode.

    ``None`` or ``"all"`` keeps every episode; a missing episode gives no rows.
    """
    out = comments
    if title_key is not None:
        out = out.where(F.col("title_key") == F.lit(title_key))
    if not _is_all(episode):
        out = out.where(F.col("episode") == F.lit(int(episode)))
    return out


def filter_time_range(comments: DataFrame, start_date=None, end_date=None, tz: str = "UTC") -> DataFrame:
    """Rows posted from local midnight of ``start_date`` to local midnight of
    ``end_date``, both instants included.

    With only a start date, rows posted exactly at its midnight; with only an end
    date, or none, every row.
    """
    if start_date is None:
        return comments
    lo = local_midnight_epoch(start_date, tz)
    if end_date is None:
        return comments.where(F.col("create_time") == F.lit(lo))
    hi = local_midnight_epoch(end_date, tz)
    return comments.where((F.col("create_time") >= F.lit(lo)) & (F.col("create_time") <= F.lit(hi)))


def filter_date_range(comments: DataFrame, start_date=None, end_date=None, tz: str = "UTC") -> DataFrame:
    """Rows posted on the local calendar days ``start_date`` to ``end_date``,
    both included; applies only when both dates are given."""
    if start_date is None or end_date is None:
        return comments
    end = dt.date.fromisoformat(end_date) if isinstance(end_date, str) else end_date
    lo = local_midnight_epoch(start_date, tz)
    hi = local_midnight_epoch(end + dt.timedelta(days=1), tz)
    return comments.where((F.col("create_time") >= F.lit(lo)) & (F.col("create_time") < F.lit(hi)))


def comment_texts(comments: DataFrame, keep_empty: bool = False) -> DataFrame:
    """``(id, title_key, episode, content)`` for text analysis; the empty string is
    left out unless ``keep_empty``. Blank texts are kept."""
    out = comments.select("id", "title_key", "episode", "content")
    if not keep_empty:
        out = out.where(F.length("content") > 0)
    return out
