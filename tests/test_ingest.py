"""Ingest jobs against row-by-row Python statements of the same rules."""

import os

import pytest
from danmuflow.operators import pages as P
from danmuflow.plans import ingest as J
from tests import brute

FOLDERS = ["sf0.01", "odd"]


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("name", FOLDERS)
def test_page_extraction(spark, name):
    d = folder(name)
    pages = brute.load(d, "show_pages")
    infos = {p["page_id"]: brute.page_info(p) for p in pages}
    got = {r.page_id: (r.n_scripts, r.script) for r in J.extract_script(spark, d).collect()}
    assert got == {k: (v["n_scripts"], v["script"]) for k, v in infos.items()}
    rejects = {r.page_id: r.reason for r in J.page_rejects(spark, d).collect()}
    expected = {p["page_id"]: brute.reject_reason(p, infos[p["page_id"]]) for p in pages}
    assert rejects == {k: v for k, v in expected.items() if v is not None}
    eps = sorted(tuple(r) for r in J.extract_episodes(spark, d).collect())
    exp_eps = sorted((k, i + 1, v["title"], vid) for k, v in infos.items()
                     if v["script"] is not None and v["title"] and v["video_ids"]
                     for i, vid in enumerate(v["video_ids"]))
    assert eps == exp_eps
    meta = sorted(tuple(r) for r in J.extract_metadata(spark, d).collect())
    exp_meta = sorted((k, v["title"], v["type"], v["nation"], v["popularity"], v["update_time"], v["introduction"])
                      for k, v in infos.items() if v["script"] is not None and v["title"] is not None)
    assert meta == exp_meta


@pytest.mark.parametrize("name", FOLDERS)
def test_cover_url(spark, name):
    d = folder(name)
    got = {r.page_id: (r.n_covers, r.cover_url) for r in J.extract_cover_url(spark, d).collect()}
    for p in brute.load(d, "show_pages"):
        covers = [u for u in brute.IMG.findall(p["html"] or "") if u.startswith(J.COVER_PREFIX)]
        assert got[p["page_id"]] == (len(covers), covers[-1] if covers else None)


@pytest.mark.parametrize("name", FOLDERS)
def test_video_map(spark, name):
    d = folder(name)
    got = {r.video_id: (r.title, r.title_key, r.episode) for r in J.video_episode_map(spark, d).collect()}
    assert got == brute.video_map(brute.load(d, "show_pages"))


@pytest.mark.parametrize("name", FOLDERS)
def test_parse_and_rejects(spark, name):
    d = folder(name)
    rows = brute.load(d, "barrage_segments")
    exp_items, exp_rejects = [], []
    for r in rows:
        reason, items = brute.parse_payload(r["payload"])
        if reason:
            exp_rejects.append((r["video_id"], r["segment_no"], None, reason))
            continue
        for pos, it in enumerate(items):
            exp_items.append((r["video_id"], r["segment_no"], pos, it["item_id"], it["time_offset"],
                              it["create_time"], it["content"]))
            if it["time_offset"] is None or it["create_time"] is None or it["content"] is None:
                exp_rejects.append((r["video_id"], r["segment_no"], pos, "bad_item"))
    got = [(r.video_id, r.segment_no, r.item_pos, r.item_id, r.time_offset, r.create_time, r.content)
           for r in J.parse_segments(spark, d).collect()]
    def key(t):
        return tuple((x is None, str(x)) for x in t)

    assert sorted(got, key=key) == sorted(exp_items, key=key)
    rej = [(r.video_id, r.segment_no, r.item_pos, r.reason) for r in J.segment_rejects(spark, d).collect()]
    assert sorted(rej, key=key) == sorted(exp_rejects, key=key)


@pytest.mark.parametrize("name", FOLDERS)
def test_segments_until_gap(spark, name):
    d = folder(name)
    got = {(r.video_id, r.segment_no): r.n_items for r in J.segments_until_gap(spark, d).collect()}
    exp = {k: v[1] for k, v in brute.kept_segments(brute.load(d, "barrage_segments")).items()}
    assert got == exp


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_ingest_job_run_again_returns_the_same_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(J, "work_dir", lambda _: str(tmp_path))  # a store without earlier crawls
    d = folder("odd")
    first = rows_of(J.ingest_crawl(spark, d))
    assert first and rows_of(J.ingest_crawl(spark, d)) == first


def test_write_comments_round_trip(spark):
    d = folder("odd")
    counts = {r.title_key: r.n_rows for r in J.write_comments(spark, d).collect()}
    exp = {}
    for r in brute.load(d, "danmu"):
        exp[r["title_key"]] = exp.get(r["title_key"], 0) + 1
    assert counts == exp


def test_title_key_rule(spark):
    df = spark.createDataFrame([(1, "斗破 苍穹: 第2季!"), (2, "A-B"), (3, "AB"), (4, "ｎｉｃｅ 😀 ٣")], "id long, title string")
    from danmuflow.operators.catalog import title_keys
    got = {r.id: r.title_key for r in title_keys(df).collect()}
    assert got == {1: "斗破_苍穹_第2季", 2: "AB", 3: "AB", 4: "ｎｉｃｅ__٣"}
    assert got == {i: brute.title_key(t) for i, t in [(1, "斗破 苍穹: 第2季!"), (2, "A-B"), (3, "AB"), (4, "ｎｉｃｅ 😀 ٣")]}


def test_page_fields_made_rows(spark):
    # Made-up page for the test: 13 empty scripts, then metadata with an empty and a later value.
    head = "".join("<script>x</script>" for _ in range(12))
    meta = '<SCRIPT type="a">  {"title":"T","video_ids":["a","b","a"],"hotval":"","hotval":"7"}\n</script >'
    html = f"<html>{head}{meta}<script></script></html>"
    df = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string") \
        .selectExpr("page_id", "url", "current_timestamp() fetched_at", "html")
    s = P.extract_script(df).first()
    assert s.n_scripts == 14 and s.script.startswith('{"title"')
    assert [r.video_id for r in P.extract_episodes(df).orderBy("episode").collect()] == ["a", "b", "a"]
    m = P.extract_metadata(df).first()
    assert m.popularity == "7" and m.type == "无"


@pytest.mark.parametrize("name", FOLDERS)
def test_catalog_upsert_and_changes_on_tables(spark, name):
    d = folder(name)
    stored = {r["title"]: r for r in brute.load(d, "show_info")}
    incoming = brute.incoming_catalog(brute.load(d, "show_pages"))
    fields = ["type", "nation", "popularity", "update_time", "introduction"]
    got = {r.title: r for r in J.upsert_catalog(spark, d).collect()}
    assert set(got) == set(stored) | set(incoming)
    top = max(r["id"] for r in stored.values())
    for t, r in got.items():
        if t in stored:
            assert r.id == stored[t]["id"]
        else:
            assert r.id > top
        want = incoming[t] if t in incoming else tuple(stored[t][f] for f in fields)
        assert tuple(getattr(r, f) for f in fields) == want
    assert len({r.id for r in got.values()}) == len(got)
    changes = {r.title: (r.change, r.n_fields) for r in J.catalog_changes(spark, d).collect()}
    for t in got:
        if t not in stored:
            assert changes[t] == ("new", 0)
        elif t not in incoming:
            assert changes[t] == ("unseen", 0)
        else:
            n = sum(a != b for a, b in zip(incoming[t], (stored[t][f] for f in fields)))
            assert changes[t] == (("updated", n) if n else ("unchanged", 0))


@pytest.mark.parametrize("name", FOLDERS)
def test_crawl_report_matches_row_by_row(spark, name):
    d = folder(name)
    got = {(r.title_key, r.episode): (r.n_segments, r.n_items, r.n_inserted, r.n_stored, r.n_repeats)
           for r in J.crawl_episode_report(spark, d).collect()}
    assert got == brute.crawl_report(d)


@pytest.mark.parametrize("name", FOLDERS)
def test_title_key_collisions_on_tables(spark, name):
    d = folder(name)
    titles = {r["title"] for r in brute.load(d, "show_info")}
    for p in brute.load(d, "show_pages"):
        info = brute.page_info(p)
        if info["script"] is not None and info["title"] is not None:
            titles.add(info["title"])
    by_key = {}
    for t in titles:
        by_key.setdefault(brute.title_key(t), set()).add(t)
    exp = {k: sorted(v) for k, v in by_key.items() if len(v) > 1}
    got = {r.title_key: list(r.titles) for r in J.title_key_collisions(spark, d).collect()}
    assert got == exp
