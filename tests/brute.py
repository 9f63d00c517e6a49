"""Plain-Python statements of the ingest rules, row by row, for checking the Spark
jobs on small tables."""

from __future__ import annotations

import json
import re

import duckdb

SCRIPT = re.compile(r"<script\b[^>]*>(.*?)</script\s*>", re.I | re.S)
IMG = re.compile(r'<img\b[^>]*?\ssrc="([^"]*)"', re.I | re.S)
TITLE = re.compile(r'"title":\s*"([^"]+)"')
VIDEO_IDS = re.compile(r'"video_ids":\s*(\[[^\]\n\r]*\])')
FIELDS = [("type_name", "type"), ("area_name", "nation"), ("hotval", "popularity"),
          ("holly_online_time", "update_time"), ("cover_description", "introduction")]
INT = re.compile(r"[+-]?[0-9]+")
KEY_DROP = re.compile(r"[^\w]|_", re.U)


def load(data_dir: str, table: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def title_key(title: str) -> str:
    import unicodedata
    s = title.replace(" ", "_")
    return "".join(c for c in s if c == "_" or unicodedata.category(c)[0] in "LN")


def page_info(page: dict) -> dict:
    html = page["html"]
    out = {"page_id": page["page_id"], "n_scripts": None, "script": None, "title": None, "video_ids": None}
    if html is None:
        return out
    scripts = SCRIPT.findall(html)
    out["n_scripts"] = len(scripts)
    if len(scripts) >= 14:
        out["script"] = re.sub(r"^\s+|\s+$", "", scripts[12])
    s = out["script"]
    if s is not None:
        m = TITLE.search(s)
        out["title"] = m.group(1) if m else None
        m = VIDEO_IDS.search(s)
        if m:
            try:
                ids = json.loads(m.group(1))
                out["video_ids"] = ids if isinstance(ids, list) and all(isinstance(x, str) for x in ids) else None
            except ValueError:
                out["video_ids"] = None
        for key, name in FIELDS:
            m = re.search(rf'"{key}"\s*:\s*"([^"]+)"', s)
            out[name] = m.group(1) if m else "无"
    return out


def reject_reason(page: dict, info: dict) -> str | None:
    if page["html"] is None:
        return "no_html"
    if info["script"] is None:
        return "few_scripts"
    if info["title"] is None:
        return "no_title"
    if not info["video_ids"]:
        return "no_video_ids"
    return None


def to_long(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and INT.fullmatch(v):
        return int(v)
    return None


def parse_payload(payload):
    """Returns (reason, items): reason is None for a readable payload."""
    if payload is None:
        return "no_payload", None
    try:
        obj = json.loads(payload)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict) or not isinstance(obj.get("barrage_list"), list):
        return "no_list", None
    items = []
    for it in obj["barrage_list"]:
        def s(k):
            v = it.get(k)
            return v if isinstance(v, str) else None
        items.append({"item_id": s("id"), "time_offset": to_long(it.get("time_offset")),
                      "create_time": to_long(it.get("create_time")), "content": s("content")})
    return None, items


def kept_segments(segments: list[dict], num: int = 10000) -> dict:
    """(video_id, segment_no) -> (fetched_at, n_items) under the first-gap rule."""
    best = {}
    for row in segments:
        reason, items = parse_payload(row["payload"])
        if reason is None and items:
            k = (row["video_id"], row["segment_no"])
            if k not in best or row["fetched_at"] > best[k][0]:
                best[k] = (row["fetched_at"], len(items))
    by_video = {}
    for (v, s) in best:
        by_video.setdefault(v, set()).add(s)
    out = {}
    for v, segs in by_video.items():
        s = 0
        while s in segs and s < num:
            out[(v, s)] = best[(v, s)]
            s += 1
    return out


def video_map(pages: list[dict]) -> dict:
    best = {}
    for p in pages:
        info = page_info(p)
        if reject_reason(p, info) is not None:
            continue
        for pos, vid in enumerate(info["video_ids"]):
            rank = (p["fetched_at"], p["page_id"], -pos)
            if vid not in best or rank > best[vid][0]:
                best[vid] = (rank, info["title"], pos + 1)
    return {v: (t, title_key(t), e) for v, (_, t, e) in best.items()}


def appended(data_dir: str) -> list[tuple]:
    """Keys and contents the crawl batch inserts, in arrival order."""
    pages = load(data_dir, "show_pages")
    segments = load(data_dir, "barrage_segments")
    danmu = load(data_dir, "danmu")
    vmap = video_map(pages)
    kept = kept_segments(segments)
    seen_fetch = set()
    items = []
    for row in segments:
        k = (row["video_id"], row["segment_no"])
        if k not in kept or kept[k][0] != row["fetched_at"]:
            continue
        fk = (row["video_id"], row["segment_no"], row["fetched_at"])
        if fk in seen_fetch:
            continue
        seen_fetch.add(fk)
        _, its = parse_payload(row["payload"])
        if row["video_id"] not in vmap:
            continue
        _, key, ep = vmap[row["video_id"]]
        for pos, it in enumerate(its):
            if it["time_offset"] is None or it["create_time"] is None or it["content"] is None:
                continue
            items.append(((ep, row["segment_no"], row["video_id"], pos),
                          (key, ep, it["time_offset"], it["create_time"], it["content"][:255]), it["content"]))
    stored = {(r["title_key"], r["episode"], r["time_offset"], r["create_time"], r["content"][:255]) for r in danmu}
    items.sort(key=lambda x: x[0])
    out, seen = [], set()
    for _, key, content in items:
        if key in stored or key in seen:
            continue
        seen.add(key)
        out.append((key[0], key[1], key[2], key[3], content))
    return out


def incoming_catalog(pages: list[dict]) -> dict:
    """Exact title -> fields of the latest accepted page."""
    best = {}
    for p in pages:
        info = page_info(p)
        if reject_reason(p, info) is not None:
            continue
        rank = (p["fetched_at"], p["page_id"])
        if info["title"] not in best or rank > best[info["title"]][0]:
            best[info["title"]] = (rank, tuple(info[n] for _, n in FIELDS))
    return {t: v for t, (_, v) in best.items()}


def crawl_report(data_dir: str) -> dict:
    pages = load(data_dir, "show_pages")
    segments = load(data_dir, "barrage_segments")
    danmu = load(data_dir, "danmu")
    vmap = video_map(pages)
    kept = kept_segments(segments)
    stored = {(r["title_key"], r["episode"], r["time_offset"], r["create_time"], r["content"][:255]) for r in danmu}
    seen_fetch, items = set(), []
    for row in segments:
        k = (row["video_id"], row["segment_no"])
        if k not in kept or kept[k][0] != row["fetched_at"]:
            continue
        fk = (row["video_id"], row["segment_no"], row["fetched_at"])
        if fk in seen_fetch or row["video_id"] not in vmap:
            continue
        seen_fetch.add(fk)
        _, key, ep = vmap[row["video_id"]]
        for pos, it in enumerate(parse_payload(row["payload"])[1]):
            if it["time_offset"] is None or it["create_time"] is None or it["content"] is None:
                continue
            items.append(((ep, row["segment_no"], row["video_id"], pos),
                          (key, ep, it["time_offset"], it["create_time"], it["content"][:255])))
    items.sort()
    report, seen = {}, set()
    for _, key in items:
        g = report.setdefault((key[0], key[1]), [0, 0, 0, 0])
        g[1] += 1
        if key in stored:
            g[3] += 1
        elif key not in seen:
            g[2] += 1
        seen.add(key)
    for (v, s) in kept:
        if v in vmap:
            g = report.get((vmap[v][1], vmap[v][2]))
            if g is not None:
                g[0] += 1
    return {k: (a, b, c, d, b - c - d) for k, (a, b, c, d) in report.items()}
