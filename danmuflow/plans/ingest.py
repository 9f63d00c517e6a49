"""Crawl ingest jobs: page extraction, segment parsing, the comment store and the
catalog upsert. Jobs that write put their output in a new folder below the work
folder (``spark.checkpoint.dir``) and return what they wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from danmuflow.operators import activity
from danmuflow.operators import audit as A
from danmuflow.operators import catalog as C
from danmuflow.operators import ingest as I
from danmuflow.operators import pages as P
from danmuflow.operators import segments as S
from danmuflow.operators import store as ST
from danmuflow.operators.crawl_reports import CrawlReports
from danmuflow.schemas import CATALOG, COMMENTS
from danmuflow.session import run_dir, work_dir, written
from danmuflow.sources import tables
from danmuflow.sources.jdbc import read_comment_tables

# Address prefix of the site's cover images.
COVER_PREFIX = "https://img.vcdn.example/vcover/"


def extract_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metadata script of every rendered page."""
    return P.extract_script(tables.pages(spark, data_dir))


EXTRACT_SCRIPT_SQL = r"""
WITH s AS (
  SELECT page_id, html, regexp_extract_all(html, '(?is)<script\b[^>]*>(.*?)</script\s*>', 1) AS b
  FROM show_pages)
SELECT page_id,
       CAST(CASE WHEN html IS NULL THEN NULL ELSE len(b) END AS INTEGER) AS n_scripts,
       CASE WHEN len(b) >= 14 THEN regexp_replace(b[13], '^\s+|\s+$', '', 'g') END AS script
FROM s
"""


def extract_cover_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cover image of every rendered page."""
    return P.extract_cover_url(tables.pages(spark, data_dir), COVER_PREFIX)


EXTRACT_COVER_URL_SQL = r"""
WITH s AS (
  SELECT page_id,
         list_filter(regexp_extract_all(coalesce(html, ''), '(?is)<img\b[^>]*?\ssrc="([^"]*)"', 1),
                     lambda u: starts_with(u, 'https://img.vcdn.example/vcover/')) AS c
  FROM show_pages)
SELECT page_id, CAST(len(c) AS INTEGER) AS n_covers, c[-1] AS cover_url FROM s
"""


def extract_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and numbered episode video ids of every page."""
    return P.extract_episodes(tables.pages(spark, data_dir))


def extract_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """A catalog row read from every page's metadata script."""
    return P.extract_metadata(tables.pages(spark, data_dir))


# Page fields in SQL: the 13th script of pages with at least 14, the first
# title and the first video id array.
PAGE_FIELDS_SQL = r"""WITH s AS (
  SELECT page_id, url, fetched_at, html,
         regexp_extract_all(html, '(?is)<script\b[^>]*>(.*?)</script\s*>', 1) AS b
  FROM show_pages),
t AS (
  SELECT page_id, url, fetched_at, html,
         CASE WHEN len(b) >= 14 THEN regexp_replace(b[13], '^\s+|\s+$', '', 'g') END AS script
  FROM s),
u AS (
  SELECT *, nullif(regexp_extract(script, '"title":\s*"([^"]+)"', 1), '') AS title,
         nullif(regexp_extract(script, '"video_ids":\s*(\[[^\]\n\r]*\])', 1), '') AS ids_text
  FROM t)"""

EXTRACT_METADATA_SQL = PAGE_FIELDS_SQL + r"""
SELECT page_id, title,
       coalesce(nullif(regexp_extract(script, '"type_name"\s*:\s*"([^"]+)"', 1), ''), '无') AS type,
       coalesce(nullif(regexp_extract(script, '"area_name"\s*:\s*"([^"]+)"', 1), ''), '无') AS nation,
       coalesce(nullif(regexp_extract(script, '"hotval"\s*:\s*"([^"]+)"', 1), ''), '无') AS popularity,
       coalesce(nullif(regexp_extract(script, '"holly_online_time"\s*:\s*"([^"]+)"', 1), ''), '无') AS update_time,
       coalesce(nullif(regexp_extract(script, '"cover_description"\s*:\s*"([^"]+)"', 1), ''), '无')
         AS introduction
FROM u WHERE script IS NOT NULL AND title IS NOT NULL
"""

PAGE_REJECTS_SQL = PAGE_FIELDS_SQL + r""",
v AS (
  SELECT page_id, url,
         CASE WHEN html IS NULL THEN 'no_html'
              WHEN script IS NULL THEN 'few_scripts'
              WHEN title IS NULL THEN 'no_title'
              WHEN ids_text IS NULL OR NOT json_valid(ids_text)
                   OR len(from_json(ids_text, '["VARCHAR"]')) = 0 THEN 'no_video_ids' END AS reason
  FROM u)
SELECT page_id, url, reason FROM v WHERE reason IS NOT NULL
"""


# Episode rows of pages with a script, a title and a readable id array.
EPISODES_CTE = r""",
e AS (
  SELECT page_id, fetched_at, title, from_json(ids_text, '["VARCHAR"]') AS ids FROM u
  WHERE script IS NOT NULL AND title IS NOT NULL AND ids_text IS NOT NULL AND json_valid(ids_text)),
x AS (
  SELECT page_id, fetched_at, title, unnest(ids) AS video_id,
         CAST(unnest(generate_series(1, len(ids))) AS INTEGER) AS episode
  FROM e)"""

EXTRACT_EPISODES_SQL = PAGE_FIELDS_SQL + EPISODES_CTE + """
SELECT page_id, episode, title, video_id FROM x
"""

VIDEO_EPISODE_MAP_SQL = PAGE_FIELDS_SQL + EPISODES_CTE + r""",
r AS (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, page_id DESC, episode ASC) AS rn
  FROM x)
SELECT video_id, title, regexp_replace(replace(title, ' ', '_'), '[^\p{L}\p{N}_]', '', 'g') AS title_key,
       episode, page_id
FROM r WHERE rn = 1
"""

TITLE_KEY_COLLISIONS_SQL = PAGE_FIELDS_SQL + r""",
m AS (
  SELECT title FROM u WHERE script IS NOT NULL AND title IS NOT NULL
  UNION SELECT title FROM show_info),
k AS (SELECT regexp_replace(replace(title, ' ', '_'), '[^\p{L}\p{N}_]', '', 'g') AS title_key, title FROM m)
SELECT title_key, CAST(count(*) AS INTEGER) AS n_titles, list_sort(list(title)) AS titles
FROM k GROUP BY title_key HAVING count(*) >= 2
"""


def page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that give no catalog row or episodes, with the first reason."""
    return P.page_rejects(tables.pages(spark, data_dir))


def title_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage keys shared by distinct titles of the catalog and the pages."""
    titles = (tables.catalog(spark, data_dir).select("title")
              .unionByName(P.extract_metadata(tables.pages(spark, data_dir)).select("title")))
    return C.title_key_collisions(titles)


def video_episode_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video id to title, key and episode from the latest accepted page, written
    as a table for later crawls."""
    path = f"{run_dir(spark, 'video_map')}/video_map"
    P.video_episode_map(tables.pages(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def parse_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per comment item of every readable payload."""
    return S.parse_segments(tables.segments(spark, data_dir))


PARSE_SEGMENTS_SQL = r"""
WITH f AS (
  SELECT video_id, segment_no, fetched_at, CAST(json_extract(payload, '$.barrage_list') AS JSON[]) AS items
  FROM barrage_segments
  WHERE json_valid(payload) AND json_type(payload, '$.barrage_list') = 'ARRAY'),
x AS (
  SELECT video_id, segment_no, fetched_at, unnest(items) AS it,
         unnest(generate_series(0, len(items) - 1)) AS pos
  FROM f)
SELECT video_id, segment_no, fetched_at, CAST(pos AS INTEGER) AS item_pos,
       json_extract_string(it, '$.id') AS item_id,
       CASE WHEN regexp_full_match(json_extract_string(it, '$.time_offset'), '[+-]?[0-9]+')
            THEN TRY_CAST(json_extract_string(it, '$.time_offset') AS BIGINT) END AS time_offset,
       CASE WHEN regexp_full_match(json_extract_string(it, '$.create_time'), '[+-]?[0-9]+')
            THEN TRY_CAST(json_extract_string(it, '$.create_time') AS BIGINT) END AS create_time,
       json_extract_string(it, '$.content') AS content
FROM x
"""


def segments_until_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments kept by the crawler's first-gap rule, one fetch each."""
    return S.segments_until_gap(tables.segments(spark, data_dir))


SEGMENTS_UNTIL_GAP_SQL = """
WITH f AS (
  SELECT video_id, segment_no, fetched_at, CAST(json_array_length(payload, '$.barrage_list') AS INTEGER) AS n_items
  FROM barrage_segments
  WHERE json_valid(payload) AND json_type(payload, '$.barrage_list') = 'ARRAY'),
c AS (
  SELECT video_id, segment_no, max(fetched_at) AS fetched_at, arg_max(n_items, fetched_at) AS n_items
  FROM f WHERE n_items > 0 AND segment_no >= 0 AND segment_no < 10000 GROUP BY video_id, segment_no),
r AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY segment_no) - 1 AS pos FROM c)
SELECT video_id, segment_no, fetched_at, n_items FROM r WHERE segment_no = pos
"""


def segment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable payloads and unstorable items, with a reason each."""
    return S.segment_rejects(tables.segments(spark, data_dir))


SEGMENT_REJECTS_SQL = r"""
WITH r AS (
  SELECT video_id, segment_no, fetched_at, CAST(NULL AS INTEGER) AS item_pos,
         CASE WHEN payload IS NULL THEN 'no_payload'
              WHEN NOT json_valid(payload) THEN 'bad_json'
              WHEN json_type(payload, '$.barrage_list') IS DISTINCT FROM 'ARRAY' THEN 'no_list' END AS reason
  FROM barrage_segments),
f AS (
  SELECT video_id, segment_no, fetched_at, CAST(json_extract(payload, '$.barrage_list') AS JSON[]) AS items
  FROM barrage_segments
  WHERE json_valid(payload) AND json_type(payload, '$.barrage_list') = 'ARRAY'),
x AS (
  SELECT video_id, segment_no, fetched_at, unnest(items) AS it,
         unnest(generate_series(0, len(items) - 1)) AS pos
  FROM f)
SELECT * FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT video_id, segment_no, fetched_at, CAST(pos AS INTEGER) AS item_pos, 'bad_item' AS reason FROM x
WHERE json_extract_string(it, '$.content') IS NULL
   OR NOT coalesce(regexp_full_match(json_extract_string(it, '$.time_offset'), '[+-]?[0-9]+'), false)
   OR TRY_CAST(json_extract_string(it, '$.time_offset') AS BIGINT) IS NULL
   OR NOT coalesce(regexp_full_match(json_extract_string(it, '$.create_time'), '[+-]?[0-9]+'), false)
   OR TRY_CAST(json_extract_string(it, '$.create_time') AS BIGINT) IS NULL
"""


def store_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert keys held by more than one stored comment."""
    return ST.store_key_violations(tables.comments(spark, data_dir))


STORE_KEY_VIOLATIONS_SQL = """
SELECT title_key, episode, time_offset, create_time, substr(content, 1, 255) AS prefix,
       count(*) AS n_rows, list_sort(list(id)) AS ids
FROM danmu GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2
"""


def dedupe_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store compacted to one row per insert key, written to a new folder."""
    path = f"{run_dir(spark, 'deduped')}/store"
    ST.write_partitioned(ST.dedupe_store(tables.comments(spark, data_dir)), path, mode="overwrite")
    return ST.read_partitioned(spark, path)


DEDUPE_STORE_SQL = """
SELECT id, title_key, episode, time_offset, create_time, content FROM (
  SELECT *, row_number() OVER (PARTITION BY title_key, episode, time_offset, create_time, substr(content, 1, 255)
                               ORDER BY id) AS rn
  FROM danmu) WHERE rn = 1
"""


def append_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """New comments of the crawl batch, appended to a partitioned store."""
    out = run_dir(spark, "append")
    batch = I.crawl_batch(tables.pages(spark, data_dir), tables.segments(spark, data_dir), out)
    I.new_comments(batch, tables.comments(spark, data_dir)).write.parquet(f"{out}/inserted")
    written = spark.read.schema(ST.COMMENTS).parquet(f"{out}/inserted")
    ST.write_partitioned(written, f"{out}/store")
    return written


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after the crawl, written as a new snapshot."""
    pages = tables.pages(spark, data_dir)
    stored = tables.catalog(spark, data_dir)
    result = ST.upsert_catalog(stored, P.latest_metadata(pages), ST.max_id(stored) + 1)
    path = f"{run_dir(spark, 'catalog')}/catalog"
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Incoming catalog rows: per exact title, the fields of the latest accepted page.
INCOMING_CATALOG_CTE = r""",
acc AS (
  SELECT * FROM u WHERE html IS NOT NULL AND script IS NOT NULL AND title IS NOT NULL
    AND ids_text IS NOT NULL AND json_valid(ids_text) AND len(from_json(ids_text, '["VARCHAR"]')) > 0),
meta AS (
  SELECT title, fetched_at, page_id,
         coalesce(nullif(regexp_extract(script, '"type_name"\s*:\s*"([^"]+)"', 1), ''), '无') AS type,
         coalesce(nullif(regexp_extract(script, '"area_name"\s*:\s*"([^"]+)"', 1), ''), '无') AS nation,
         coalesce(nullif(regexp_extract(script, '"hotval"\s*:\s*"([^"]+)"', 1), ''), '无') AS popularity,
         coalesce(nullif(regexp_extract(script, '"holly_online_time"\s*:\s*"([^"]+)"', 1), ''), '无')
           AS update_time,
         coalesce(nullif(regexp_extract(script, '"cover_description"\s*:\s*"([^"]+)"', 1), ''), '无')
           AS introduction,
         row_number() OVER (PARTITION BY title ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM acc),
inc AS (SELECT title, type, nation, popularity, update_time, introduction FROM meta WHERE rn = 1)"""

CATALOG_CHANGES_SQL = PAGE_FIELDS_SQL + INCOMING_CATALOG_CTE + """,
j AS (
  SELECT coalesce(s.title, i.title) AS title, s.title IS NOT NULL AS stored, i.title IS NOT NULL AS seen,
         (s.type IS DISTINCT FROM i.type)::INT + (s.nation IS DISTINCT FROM i.nation)::INT
         + (s.popularity IS DISTINCT FROM i.popularity)::INT + (s.update_time IS DISTINCT FROM i.update_time)::INT
         + (s.introduction IS DISTINCT FROM i.introduction)::INT AS n
  FROM show_info s FULL OUTER JOIN inc i ON s.title = i.title)
SELECT title,
       CASE WHEN NOT stored THEN 'new' WHEN NOT seen THEN 'unseen' WHEN n > 0 THEN 'updated' ELSE 'unchanged' END
         AS change,
       CAST(CASE WHEN stored AND seen AND n > 0 THEN n ELSE 0 END AS INTEGER) AS n_fields
FROM j
"""

UPSERT_CATALOG_SQL = PAGE_FIELDS_SQL + INCOMING_CATALOG_CTE + """
SELECT coalesce(s.id, (SELECT max(id) FROM show_info)
                      + row_number() OVER (PARTITION BY s.id IS NULL ORDER BY i.title)) AS id,
       coalesce(s.title, i.title) AS title,
       CASE WHEN i.title IS NOT NULL THEN i.type ELSE s.type END AS type,
       CASE WHEN i.title IS NOT NULL THEN i.nation ELSE s.nation END AS nation,
       CASE WHEN i.title IS NOT NULL THEN i.popularity ELSE s.popularity END AS popularity,
       CASE WHEN i.title IS NOT NULL THEN i.update_time ELSE s.update_time END AS update_time,
       CASE WHEN i.title IS NOT NULL THEN i.introduction ELSE s.introduction END AS introduction
FROM show_info s FULL OUTER JOIN inc i ON s.title = i.title
"""


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the crawl did to each catalog title."""
    pages = tables.pages(spark, data_dir)
    return ST.catalog_changes(tables.catalog(spark, data_dir), P.latest_metadata(pages))


def write_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the store partitioned by title key; rows written per partition."""
    path = f"{run_dir(spark, 'store')}/store"
    ST.write_partitioned(tables.comments(spark, data_dir), path, mode="overwrite")
    return (ST.read_partitioned(spark, path).groupBy("title_key")
            .agg(F.count(F.lit(1)).alias("n_rows")))


WRITE_COMMENTS_SQL = """
SELECT title_key, count(*) AS n_rows FROM danmu GROUP BY title_key
"""


def crawl_store(spark: SparkSession, data_dir: str, name: str = "crawl-store") -> I.CrawlStore:
    """The store called ``name`` that began with the tables of ``data_dir``, kept in the work folder from one
    job to the next."""
    comments, catalog = tables.comments(spark, data_dir), tables.catalog(spark, data_dir)
    return I.CrawlStore(spark, f"{work_dir(spark)}/{name}-{I.crawl_mark(comments, catalog)}", comments, catalog)


def ingest_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole crawl ingest; returns the comments it inserted, also when it is run again."""
    store = crawl_store(spark, data_dir)
    return store.table(store.add(tables.pages(spark, data_dir), tables.segments(spark, data_dir)), "inserted")


def refresh_after_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job after a crawl: ingests it, updates the reports of the titles it touched, and returns the
    episode report of the whole store."""
    store = crawl_store(spark, data_dir)
    crawl = store.add(tables.pages(spark, data_dir), tables.segments(spark, data_dir))
    reports = CrawlReports(store)
    reports.refresh()
    return reports.episodes(crawl)


# The video to episode map and the episodes' running times in SQL.
LENGTHS_CTE = PAGE_FIELDS_SQL + EPISODES_CTE + r""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, page_id DESC, episode ASC) AS rn
  FROM x),
video_map AS (
  SELECT video_id, regexp_replace(replace(title, ' ', '_'), '[^\p{L}\p{N}_]', '', 'g') AS title_key, episode
  FROM ranked WHERE rn = 1),
lengths AS (
  SELECT title_key, episode, max(duration_ms) AS length FROM video_map JOIN videos USING (video_id)
  WHERE duration_ms > 0 GROUP BY 1, 2)"""


def _lengths(spark: SparkSession, data_dir: str, fields: DataFrame) -> DataFrame:
    return written(A.episode_lengths(P.video_episode_map(fields), tables.videos(spark, data_dir)), "lengths")


def playback_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments in thirty equal parts of every episode's running time."""
    return activity.playback_profile(tables.comments(spark, data_dir), _lengths(spark, data_dir, tables.pages(spark, data_dir)))


PLAYBACK_PROFILE_SQL = LENGTHS_CTE + """,
d AS (
  SELECT title_key, episode, time_offset, length FROM danmu JOIN lengths USING (title_key, episode)),
n AS (
  SELECT title_key, episode, least(30 * time_offset // length, 29) AS part, count(*) AS n_comments
  FROM d WHERE time_offset BETWEEN 0 AND length GROUP BY 1, 2, 3),
g AS (SELECT title_key, episode, CAST(unnest(range(30)) AS INTEGER) AS part FROM (SELECT DISTINCT title_key, episode FROM d))
SELECT title_key, episode, part, coalesce(n_comments, 0) AS n_comments,
       coalesce(n_comments / sum(n_comments) OVER (PARTITION BY title_key, episode), 0.0) AS share
FROM g LEFT JOIN n USING (title_key, episode, part)
"""


def crawl_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next crawl's work list, written as a table: videos not fetched to their end, and where to go on."""
    video_map = written(P.video_episode_map(tables.pages(spark, data_dir)), "video-map")
    return written(A.crawl_backlog(video_map, tables.segments(spark, data_dir)), "crawl-backlog")


CRAWL_BACKLOG_SQL = LENGTHS_CTE + """,
f AS (
  SELECT video_id, segment_no, coalesce(bool_or(readable), false) AS readable, coalesce(bool_or(readable AND n > 0), false) AS filled
  FROM (SELECT video_id, segment_no, CASE WHEN json_valid(payload) THEN json_type(payload, '$.barrage_list') = 'ARRAY' END AS readable,
               CASE WHEN json_valid(payload) THEN json_array_length(payload, '$.barrage_list') END AS n
        FROM barrage_segments)
  GROUP BY 1, 2),
c AS (
  SELECT video_id, segment_no + 1 AS segment_no FROM f WHERE filled AND segment_no >= 0
  UNION SELECT video_id, 0 FROM video_map),
g AS (
  SELECT video_id, min(segment_no) AS next_segment
  FROM c ANTI JOIN (SELECT video_id, segment_no FROM f WHERE filled) USING (video_id, segment_no) GROUP BY video_id),
nx AS (SELECT * FROM video_map JOIN g USING (video_id)),
q AS (
  SELECT nx.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM f WHERE f.video_id = nx.video_id) THEN 'new'
    WHEN f.video_id IS NULL THEN 'not_fetched'
    WHEN NOT f.readable THEN 'unreadable'
    WHEN EXISTS (SELECT 1 FROM f l WHERE l.video_id = nx.video_id AND l.segment_no > next_segment AND l.filled) THEN 'gap' END AS reason
  FROM nx LEFT JOIN f ON f.video_id = nx.video_id AND f.segment_no = next_segment)
SELECT video_id, title_key, episode, CAST(next_segment AS INTEGER) AS next_segment, reason FROM q WHERE reason IS NOT NULL
"""


def audit_comment_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets comments that cannot be right aside, with their reasons; the others are written as a clean store."""
    fields = written(P.page_fields(tables.pages(spark, data_dir)).drop("html"), "pages")
    audited = written(A.audit_comments(tables.comments(spark, data_dir), tables.catalog(spark, data_dir),
                                       A.listed_episodes(fields), _lengths(spark, data_dir, fields)), "audited")
    ST.write_partitioned(audited.where(F.size("reasons") == 0), run_dir(spark, "clean-store"))
    return written(audited.where(F.size("reasons") > 0), "quarantine").select("id", "title_key", "episode", "reasons")


AUDIT_COMMENT_STORE_SQL = LENGTHS_CTE + r""",
le AS (SELECT DISTINCT regexp_replace(replace(title, ' ', '_'), '[^\p{L}\p{N}_]', '', 'g') AS title_key, episode FROM x),
st AS (SELECT DISTINCT regexp_replace(replace(title, ' ', '_'), '[^\p{L}\p{N}_]', '', 'g') AS title_key FROM show_info),
d AS (
  SELECT *, row_number() OVER (PARTITION BY title_key, episode, time_offset, create_time, substr(content, 1, 255)
                               ORDER BY id) AS nth
  FROM danmu),
r AS (
  SELECT id, d.title_key, d.episode, list_filter([
    CASE WHEN d.title_key NOT IN (SELECT title_key FROM st) AND d.title_key NOT IN (SELECT title_key FROM le) THEN 'no_title' END,
    CASE WHEN d.title_key IN (SELECT title_key FROM le) AND le.episode IS NULL THEN 'no_episode' END,
    CASE WHEN time_offset < 0 OR time_offset >= length + 1000 THEN 'outside_video' END,
    CASE WHEN create_time <= 0 THEN 'no_time' END,
    CASE WHEN nth > 1 THEN 'repeat' END], lambda reason: reason IS NOT NULL) AS reasons
  FROM d LEFT JOIN le ON d.title_key = le.title_key AND d.episode = le.episode
  LEFT JOIN lengths l ON d.title_key = l.title_key AND d.episode = l.episode)
SELECT * FROM r WHERE len(reasons) > 0
"""


def import_relational_store(spark: SparkSession, url: str, catalog_table: str, home: str) -> DataFrame:
    """Moves a relational database, its catalog table and one comment table per title, into the store at ``home``.

    Returns ``(id, title, title_key, n_comments)``: the catalog's titles with the rows of the comment table
    of their key, and comment tables that no title leads to. Running it again adds nothing.
    """
    catalog = written(tables.with_schema(spark.read.jdbc(url, catalog_table), CATALOG), "catalog-table")
    store = I.CrawlStore(spark, home, spark.createDataFrame([], COMMENTS), spark.createDataFrame([], CATALOG))
    store.take_over(read_comment_tables(spark, url), catalog)
    counts = store.comments().groupBy("title_key").agg(F.count(F.lit(1)).alias("n"))
    return (ST.title_keyed(store.catalog().select("id", "title")).join(counts, "title_key", "full_outer")
            .select("id", "title", "title_key", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_comments")))


CRAWL_EPISODE_REPORT_SQL = PAGE_FIELDS_SQL + EPISODES_CTE + r""",
vr AS (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, page_id DESC, episode ASC) AS rn
  FROM x),
vm AS (
  SELECT video_id, regexp_replace(replace(title, ' ', '_'), '[^\p{L}\p{N}_]', '', 'g') AS title_key, episode
  FROM vr WHERE rn = 1),
sf AS (
  SELECT video_id, segment_no, fetched_at, CAST(json_extract(payload, '$.barrage_list') AS JSON[]) AS items
  FROM barrage_segments
  WHERE json_valid(payload) AND json_type(payload, '$.barrage_list') = 'ARRAY'),
sc AS (
  SELECT video_id, segment_no, arg_max(items, fetched_at) AS items
  FROM sf WHERE len(items) > 0 AND segment_no >= 0 AND segment_no < 10000 GROUP BY video_id, segment_no),
sr AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY segment_no) - 1 AS pos FROM sc),
sk AS (SELECT * FROM sr WHERE segment_no = pos),
si AS (
  SELECT video_id, unnest(items) AS it FROM sk),
sv AS (
  SELECT vm.title_key, vm.episode,
         CASE WHEN regexp_full_match(json_extract_string(it, '$.time_offset'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(it, '$.time_offset') AS BIGINT) END AS time_offset,
         CASE WHEN regexp_full_match(json_extract_string(it, '$.create_time'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(it, '$.create_time') AS BIGINT) END AS create_time,
         json_extract_string(it, '$.content') AS content
  FROM si JOIN vm ON si.video_id = vm.video_id),
pk AS (
  SELECT title_key, episode, time_offset, create_time, substr(content, 1, 255) AS prefix, count(*) AS n
  FROM sv WHERE time_offset IS NOT NULL AND create_time IS NOT NULL AND content IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5),
st AS (
  SELECT DISTINCT title_key, episode, time_offset, create_time, substr(content, 1, 255) AS prefix FROM danmu),
mk AS (
  SELECT pk.*, st.title_key IS NOT NULL AS stored
  FROM pk LEFT JOIN st ON pk.title_key = st.title_key AND pk.episode = st.episode
   AND pk.time_offset = st.time_offset AND pk.create_time = st.create_time AND pk.prefix = st.prefix),
cn AS (
  SELECT title_key, episode, CAST(sum(n) AS BIGINT) AS n_items,
         count(*) FILTER (WHERE NOT stored) AS n_inserted,
         CAST(coalesce(sum(n) FILTER (WHERE stored), 0) AS BIGINT) AS n_stored
  FROM mk GROUP BY 1, 2),
sg AS (
  SELECT vm.title_key, vm.episode, count(*) AS n_segments FROM sk JOIN vm ON sk.video_id = vm.video_id
  GROUP BY 1, 2)
SELECT cn.title_key, cn.episode, coalesce(sg.n_segments, 0) AS n_segments, n_items, n_inserted, n_stored,
       n_items - n_inserted - n_stored AS n_repeats
FROM cn LEFT JOIN sg ON cn.title_key = sg.title_key AND cn.episode = sg.episode
"""


def crawl_episode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawled title and episode: segments, items, inserts, stored keys, repeats."""
    batch = I.crawl_batch(tables.pages(spark, data_dir), tables.segments(spark, data_dir), run_dir(spark, "crawl_report"))
    return ST.crawl_episode_report(batch.items, tables.comments(spark, data_dir), batch.kept, batch.video_map)
