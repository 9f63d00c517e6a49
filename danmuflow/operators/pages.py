"""Rendered title pages: the metadata script, cover image, title, episode video ids
and catalog fields, plus the pages that cannot give them.

All extraction is regular-expression work on the JVM. Patterns are parameters so
that a site change is a new argument, not new code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from danmuflow.functions.keys import title_key

# A script element: an opening tag (any case, any attributes, whose quoted values may
# hold ">") up to the next closing tag.
SCRIPT_PATTERN = r"""(?is)<script\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>(.*?)</script\s*>"""
# Double-quoted src values of image tags.
IMG_SRC_PATTERN = r"""(?is)<img\b[^>]*?\ssrc="([^"]*)\""""
# Leading and trailing white space of a script body, full-width and no-break spaces included.
EDGE_SPACE = r"(?U)^\s+|\s+$"
# The show title: key, colon right after it, optional space, non-empty value.
TITLE_PATTERN = r'"title":\s*"([^"]+)"'
# The episode id array: key, colon right after it, array up to the first closing
# bracket on the same line.
VIDEO_IDS_PATTERN = r'"video_ids":\s*(\[[^\]\n\r]*\])'
# Catalog fields in the metadata script and the catalog columns they fill.
METADATA_FIELDS = [
    ("type_name", "type"),
    ("area_name", "nation"),
    ("hotval", "popularity"),
    ("holly_online_time", "update_time"),
    ("cover_description", "introduction"),
]
MISSING = "无"  # the catalog's word for a missing value

SCRIPT_INDEX = 13
MIN_SCRIPTS = 14


def _first_match(text: Column, pattern: str) -> Column:
    """Group 1 of the first match, or null when there is none."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def with_script(pages: DataFrame, n: int = SCRIPT_INDEX, min_scripts: int = MIN_SCRIPTS) -> DataFrame:
    """Adds ``n_scripts`` and ``script``: the trimmed ``n``-th script, null unless
    the page has at least ``min_scripts`` scripts; both null without html."""
    bodies = F.regexp_extract_all(F.col("html"), F.lit(SCRIPT_PATTERN), 1)
    return (pages.withColumn("_s", bodies)
            .withColumn("n_scripts", F.when(F.col("html").isNotNull(), F.size("_s")).cast("int"))
            .withColumn("script", F.when(F.col("n_scripts") >= min_scripts,
                                         F.regexp_replace(F.get("_s", n - 1), EDGE_SPACE, "")))
            .drop("_s"))


def extract_script(pages: DataFrame, n: int = SCRIPT_INDEX, min_scripts: int = MIN_SCRIPTS) -> DataFrame:
    """``(page_id, n_scripts, script)`` for every page."""
    return with_script(pages.select("page_id", "html"), n, min_scripts).select("page_id", "n_scripts", "script")


def extract_cover_url(pages: DataFrame, prefix: str) -> DataFrame:
    """``(page_id, n_covers, cover_url)``: the last image source starting with
    ``prefix``; the largest cover comes last on the page."""
    srcs = F.regexp_extract_all(F.coalesce(F.col("html"), F.lit("")), F.lit(IMG_SRC_PATTERN), 1)
    covers = F.filter(srcs, lambda u: u.startswith(F.lit(prefix)))
    return pages.select("page_id", covers.alias("_c")).select(
        "page_id", F.size("_c").cast("int").alias("n_covers"), F.try_element_at("_c", F.lit(-1)).alias("cover_url"))


def page_fields(pages: DataFrame, n: int = SCRIPT_INDEX, min_scripts: int = MIN_SCRIPTS) -> DataFrame:
    """Pages with their script, title and parsed video id array (nulls where absent).
    Pages that have these columns are returned as they are."""
    if {"script", "title", "video_ids"} <= set(pages.columns):
        return pages
    ids_text = _first_match(F.col("script"), VIDEO_IDS_PATTERN)
    return (with_script(pages, n, min_scripts)
            .withColumn("title", _first_match(F.col("script"), TITLE_PATTERN))
            .withColumn("video_ids", F.from_json(ids_text, "array<string>")))


def extract_episodes(pages: DataFrame) -> DataFrame:
    """``(page_id, episode, title, video_id)``, episodes numbered from 1 by position."""
    f = page_fields(pages)
    return (f.where(F.col("title").isNotNull())
            .select("page_id", "title", F.posexplode("video_ids").alias("pos", "video_id"))
            .select("page_id", (F.col("pos") + 1).cast("int").alias("episode"), "title", "video_id"))


def extract_metadata(pages: DataFrame) -> DataFrame:
    """A catalog row per page with a script and a title; absent fields are ``无``."""
    f = page_fields(pages)
    cols = [F.coalesce(_first_match(F.col("script"), rf'"{key}"\s*:\s*"([^"]+)"'), F.lit(MISSING)).alias(name)
            for key, name in METADATA_FIELDS]
    return f.where(F.col("script").isNotNull() & F.col("title").isNotNull()).select("page_id", "title", *cols)


def page_rejects(pages: DataFrame) -> DataFrame:
    """``(page_id, url, reason)`` for pages that give no catalog row or episodes."""
    f = page_fields(pages)
    reason = (F.when(F.col("n_scripts").isNull(), "no_html")
              .when(F.col("script").isNull(), "few_scripts")
              .when(F.col("title").isNull(), "no_title")
              .when(F.coalesce(F.size("video_ids"), F.lit(0)) <= 0, "no_video_ids"))
    return f.select("page_id", "url", reason.alias("reason")).where(F.col("reason").isNotNull())


def accepted_pages(pages: DataFrame) -> DataFrame:
    """Page fields of the pages without a reject reason."""
    f = page_fields(pages)
    return f.where(F.col("script").isNotNull() & F.col("title").isNotNull()
                   & (F.coalesce(F.size("video_ids"), F.lit(0)) > 0))


def video_episode_map(pages: DataFrame) -> DataFrame:
    """``(video_id, title, title_key, episode, page_id)`` from the latest accepted
    page listing each video; a video listed twice on it keeps the smaller episode.

    One aggregate per video id picks the winner, so a video listed on many pages
    costs its partial aggregates only.
    """
    acc = accepted_pages(pages)
    eps = acc.select("page_id", "fetched_at", "title",
                     F.posexplode("video_ids").alias("pos", "video_id"))
    best = eps.groupBy("video_id").agg(F.max_by(
        F.struct("title", (F.col("pos") + 1).cast("int").alias("episode"), "page_id"),
        F.struct("fetched_at", "page_id", (-F.col("pos")).alias("_p"))).alias("b"))
    return best.select("video_id", "b.title", title_key(F.col("b.title")).alias("title_key"),
                       "b.episode", "b.page_id")


def latest_metadata(pages: DataFrame) -> DataFrame:
    """Per exact title, the catalog fields of the latest accepted page."""
    f = page_fields(pages)
    acc = accepted_pages(f).select("page_id", "fetched_at")
    meta = extract_metadata(f).join(acc, "page_id")
    names = [name for _, name in METADATA_FIELDS]
    best = meta.groupBy("title").agg(F.max_by(F.struct(*names), F.struct("fetched_at", "page_id")).alias("b"))
    return best.select("title", *[F.col(f"b.{n}").alias(n) for n in names])
