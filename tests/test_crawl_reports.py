"""Stored reports stay equal to reports made anew, and a crawl touches its own titles only."""

import os
from danmuflow.operators.activity import episode_summary
from danmuflow.plans import activity, ingest
from danmuflow.sources import tables


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_refresh_job_reports_the_whole_store(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "work_dir", lambda _: str(tmp_path))  # a store without earlier crawls
    got = {(r.title_key, r.episode): (r.n_comments, r.n_new, r.avg_length) for r in ingest.refresh_after_crawl(spark, data_dir).collect()}
    before = {(r.title_key, r.episode): r.n_comments for r in episode_summary(tables.comments(spark, data_dir)).collect()}
    new = ingest.ingest_crawl(spark, data_dir)
    after = episode_summary(tables.comments(spark, data_dir).union(new)).collect()
    assert got == {(r.title_key, r.episode): (r.n_comments, r.n_comments - before.get((r.title_key, r.episode), 0), r.avg_length)
                   for r in after}
    assert sum(n for _, n, _ in got.values()) == new.count() > 0


def test_dashboard_takes_one_scan_and_one_aggregate(spark, data_dir):
    charts = activity.activity_dashboard(spark, data_dir)
    plan = charts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and plan.count("Relation") == 1
