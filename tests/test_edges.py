"""Activity reports on six made-up comments whose expected values are worked out
by hand, in two time zones, and plan checks."""

import pytest

from danmuflow.operators import activity as A
from danmuflow.operators import filters as FL
from danmuflow.schemas import COMMENTS

# Made-up comments: (id, title_key, episode, time_offset, create_time, content).
ROWS = [
    (1, "t", 1, 0, 1704585600, "来了"),
    (2, "t", 1, 59999, 1704643200, "来了"),
    (3, "t", 1, 60000, 1704671999, "好🎂"),
    (4, "t", 2, 1800000, 1704672000, "哈哈哈"),
    (5, "t", 2, 1800001, 1704672001, ""),
    (6, "t", 10, -1, 1704758400, "Nice!!"),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, COMMENTS)


def test_episode_counts_and_lengths(rows):
    got = {r.episode: (r.n_comments, r.avg_length) for r in A.episode_summary(rows).collect()}
    assert got == {1: (3, 2.0), 2: (2, 1.5), 10: (1, 6.0)}
    assert [r.episode for r in A.list_episodes(rows).collect()] == [1, 2, 10]


def test_daily_in_two_zones(rows):
    utc = {str(r.date): r.n_comments for r in A.daily_distribution(rows).collect()}
    assert utc == {"2024-01-07": 3, "2024-01-08": 2, "2024-01-09": 1}
    sh = {str(r.date): r.n_comments for r in A.daily_distribution(rows, tz="Asia/Shanghai").collect()}
    assert sh == {"2024-01-07": 1, "2024-01-08": 4, "2024-01-09": 1}


def test_hourly_weekday_grid(rows):
    hours = {r.hour: r.n_comments for r in A.hourly_distribution(rows).collect()}
    assert len(hours) == 24 and hours[0] == 4 and hours[16] == 1 and hours[23] == 1 and sum(hours.values()) == 6
    days = {r.weekday: (r.label, r.n_comments) for r in A.weekday_distribution(rows).collect()}
    assert days[0] == ("周一", 2) and days[1] == ("周二", 1) and days[6] == ("周日", 3) and len(days) == 7
    grid = A.weekday_hour_matrix(rows).collect()
    assert len(grid) == 168 and sum(r.n_comments for r in grid) == 6


def test_playback(rows):
    hist = {(r.episode, r.minute): r.n_comments for r in A.playback_histogram(rows).collect()}
    assert len(hist) == 90
    assert hist[(1, 0)] == 2 and hist[(1, 1)] == 1 and hist[(2, 29)] == 1 and sum(hist.values()) == 4
    minutes = {r.minute: r.n_comments for r in A.playback_minutes(rows, by=()).collect()}
    assert minutes == {-1: 1, 0: 2, 1: 1, 30: 2}


def test_time_filters(rows):
    ids = {r.id for r in FL.filter_time_range(rows, "2024-01-07", "2024-01-08").collect()}
    assert ids == {1, 2, 3, 4}
    assert {r.id for r in FL.filter_time_range(rows, "2024-01-07").collect()} == {1}
    assert {r.id for r in FL.filter_date_range(rows, "2024-01-07", "2024-01-08").collect()} == {1, 2, 3, 4, 5}
    assert FL.filter_date_range(rows, "2024-01-07").count() == 6
    assert {r.id for r in FL.comment_texts(rows).collect()} == {1, 2, 3, 4, 6}
    assert FL.filter_episode(rows, "t", 99).count() == 0


def test_session_zone_does_not_matter(spark, rows):
    before = sorted(map(tuple, A.hourly_distribution(rows, tz="Asia/Shanghai").collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Honolulu")
    try:
        after = sorted(map(tuple, A.hourly_distribution(rows, tz="Asia/Shanghai").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_reaches_scan(spark, data_dir):
    from danmuflow.plans import activity as P
    plan = plan_of(P.filter_time_range(spark, data_dir))
    assert "PushedFilters: [IsNotNull(create_time), GreaterThanOrEqual(create_time" in plan


def test_reports_read_only_needed_columns(spark, data_dir):
    from danmuflow.plans import activity as P
    plan = plan_of(P.count_per_episode(spark, data_dir))
    assert "ReadSchema: struct<title_key:string,episode:int>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_limits_before_shuffle(spark, data_dir):
    from danmuflow.plans import activity as P
    df = P.peak_playback_minutes(spark, data_dir)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_payloads_parsed_once_per_row(spark, data_dir):
    from danmuflow.plans import ingest as P
    assert final_plan(P.parse_segments(spark, data_dir)).count("parseJson") == 1


def test_texts_segmented_once_per_row(spark, data_dir):
    from danmuflow.plans import text as P
    assert final_plan(P.top_words(spark, data_dir)).count("ArrowEvalPython") == 1


def test_report_filters(rows):
    hours = A.hourly_distribution(rows, episode=1).collect()
    assert len(hours) == 24 and sum(r.n_comments for r in hours) == 3
    days = A.weekday_distribution(rows, start_date="2024-01-07", end_date="2024-01-08").collect()
    assert sum(r.n_comments for r in days) == 4
    hist = A.playback_histogram(rows, episode=2).collect()
    assert len(hist) == 30 and sum(r.n_comments for r in hist) == 1
