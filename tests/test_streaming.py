"""Streaming jobs end equal to their batch counterparts, also after a restart."""

import os
import re

from danmuflow.operators import activity
from danmuflow.operators.pages import video_episode_map
from danmuflow.sources import tables
from danmuflow.streaming import counts
from danmuflow.streaming import ingest as stream_ingest
from tests import brute


def test_episode_counts_survive_restart(spark, tmp_path):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    comments = tables.comments(spark, d)
    src = str(tmp_path / "src")
    parts = comments.randomSplit([0.5, 0.5], seed=7)
    parts[0].write.parquet(f"{src}/a")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    counts.stream_episode_counts(spark, f"{src}/*", ck, out)
    parts[1].write.parquet(f"{src}/b")
    final = counts.stream_episode_counts(spark, f"{src}/*", ck, out)
    expected = activity.count_per_episode(comments)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, expected.collect()))


def test_hourly_activity_keeps_late_rows(spark, tmp_path):
    # Made-up comments for the test: one posted at epoch 0 arrives last.
    rows = [(1, "k", 1, 0, 7200 + 5, "a"), (2, "k", 1, 0, 7200 + 3000, "b")]
    late = [(3, "k", 1, 0, 0, "c")]
    schema = "id long, title_key string, episode int, time_offset long, create_time long, content string"
    src = str(tmp_path / "src")
    spark.createDataFrame(rows, schema).write.parquet(f"{src}/a")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    counts.stream_hourly_activity(spark, f"{src}/*", ck, out)
    spark.createDataFrame(late, schema).write.parquet(f"{src}/b")
    final = {(r.hour_start.isoformat(), r.n_comments)
             for r in counts.stream_hourly_activity(spark, f"{src}/*", ck, out).collect()}
    assert len(final) == 2 and {n for _, n in final} == {1, 2}


def test_segment_stream_equals_batch_ingest(spark, tmp_path):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    segs = tables.segments(spark, d)
    src = str(tmp_path / "src")
    segs.orderBy("fetched_at").repartition(4).write.parquet(src)
    vmap = video_episode_map(tables.pages(spark, d))
    store = tables.comments(spark, d)
    args = (f"{tmp_path}/ck", f"{tmp_path}/st", f"{tmp_path}/out")
    got = stream_ingest.stream_append_segments(spark, src, vmap, store, *args, files_per_trigger=1).collect()
    again = stream_ingest.stream_append_segments(spark, src, vmap, store, *args, files_per_trigger=1).collect()
    exp = sorted(brute.appended(d))
    assert sorted((r.title_key, r.episode, r.time_offset, r.create_time, r.content) for r in got) == exp
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))
    assert len({r.id for r in got}) == len(got)


def test_segment_stream_resumes_with_new_files(spark, tmp_path):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    segs = tables.segments(spark, d)
    first, second = segs.randomSplit([0.5, 0.5], seed=3)
    src = str(tmp_path / "src")
    first.write.parquet(f"{src}/a")
    vmap = video_episode_map(tables.pages(spark, d))
    store = tables.comments(spark, d)
    args = (f"{tmp_path}/ck", f"{tmp_path}/st", f"{tmp_path}/out")
    stream_ingest.stream_append_segments(spark, f"{src}/*", vmap, store, *args)
    second.write.parquet(f"{src}/b")
    got = stream_ingest.stream_append_segments(spark, f"{src}/*", vmap, store, *args).collect()
    exp = sorted(brute.appended(d))
    assert sorted((r.title_key, r.episode, r.time_offset, r.create_time, r.content) for r in got) == exp
    assert len({r.id for r in got}) == len(got)


def test_later_fetch_replaces_what_an_earlier_one_inserted(spark, tmp_path):
    # Made-up payloads: the later fetch of each segment holds only what the store has.
    payload = '{"barrage_list":[{"id":"1","time_offset":"%d","create_time":"5","content":"a"}]}'
    keys = {"v": "long" * 100, "w": ""}
    src = str(tmp_path / "src")

    def fetched(name, at, offsets):
        rows = [(v, 0, payload % offset) for v, offset in offsets.items()]
        (spark.createDataFrame(rows, "video_id string, segment_no int, payload string")
         .selectExpr("video_id", "segment_no", f"timestamp'{at}' as fetched_at", "payload")
         .write.parquet(f"{src}/{name}"))

    vmap = spark.createDataFrame([(v, k, 1) for v, k in keys.items()], "video_id string, title_key string, episode int")
    store = spark.createDataFrame([(9, keys["v"], 1, 7, 5, "a")],
                                  "id long, title_key string, episode int, time_offset long, create_time long, content string")
    args = (f"{src}/*", vmap, store, f"{tmp_path}/ck", f"{tmp_path}/st", f"{tmp_path}/out")

    def inserted():
        return sorted((r.title_key, r.time_offset) for r in stream_ingest.stream_append_segments(spark, *args).collect())

    fetched("a", "2024-01-01", {"v": 8, "w": 8})
    assert inserted() == [("", 8), (keys["v"], 8)]
    fetched("b", "2024-01-02", {"v": 7})
    assert inserted() == [("", 8)]


def test_batches_read_only_the_parts_of_their_videos(spark, tmp_path):
    # Made-up payloads for the test.
    rows = [(f"v{i}", 0, None, '{"barrage_list":[]}') for i in range(200)]
    stream_ingest.stage(spark.createDataFrame(rows, tables.TABLES["barrage_segments"]), f"{tmp_path}/batch=0")
    one = spark.createDataFrame([("v7",)], "video_id string")
    found = stream_ingest.staged_segments(spark, str(tmp_path), one, 0)
    assert [r.video_id for r in found.collect()] == ["v7"]
    part = one.select(stream_ingest.video_part()).first()[0]
    scan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[[^]]*part#\d+ = {part}\b", scan)
