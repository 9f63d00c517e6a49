"""Catalog listing, search and the catalog-to-comments link."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from danmuflow.operators import catalog as ops
from danmuflow.sources.tables import catalog, comments

LIST_TYPE = "动漫"
SEARCH_KEYWORD = "第2季"
LIKE_KEYWORD = "nova"
LOOKUP_TITLE = "星河回响 第2季"


def list_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows of one type."""
    return ops.list_titles(catalog(spark, data_dir), LIST_TYPE)


LIST_TITLES_SQL = f"""
SELECT id, title, type, nation, popularity, update_time, introduction FROM show_info WHERE type = '{LIST_TYPE}'
"""


def search_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles containing a literal keyword."""
    return ops.search_titles(catalog(spark, data_dir), SEARCH_KEYWORD)


SEARCH_TITLES_SQL = f"""
SELECT id, title, type FROM show_info WHERE contains(title, '{SEARCH_KEYWORD}')
"""


def search_titles_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles matching a wildcard pattern anywhere, ignoring letter case."""
    return ops.search_titles_like(catalog(spark, data_dir), LIKE_KEYWORD)


SEARCH_TITLES_LIKE_SQL = f"""
SELECT id, title, type FROM show_info WHERE lower(title) LIKE '%' || lower('{LIKE_KEYWORD}') || '%'
"""


def lookup_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog row with exactly this title."""
    return ops.lookup_title(catalog(spark, data_dir), LOOKUP_TITLE)


LOOKUP_TITLE_SQL = f"""
SELECT id, title, type, nation, popularity, update_time, introduction FROM show_info WHERE title = '{LOOKUP_TITLE}'
"""


def title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage key of every catalog title."""
    return ops.title_keys(catalog(spark, data_dir))


TITLE_KEYS_SQL = r"""
SELECT id, title, regexp_replace(replace(title, ' ', '_'), '[^\p{L}\p{N}_]', '', 'g') AS title_key
FROM show_info
"""


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles and comments per storage key, orphans on either side."""
    return ops.catalog_coverage(catalog(spark, data_dir), comments(spark, data_dir))


CATALOG_COVERAGE_SQL = r"""
WITH k AS (SELECT regexp_replace(replace(title, ' ', '_'), '[^\p{L}\p{N}_]', '', 'g') AS title_key FROM show_info),
t AS (SELECT title_key, count(*) AS n_titles FROM k GROUP BY 1),
c AS (SELECT title_key, count(*) AS n_comments FROM danmu GROUP BY 1)
SELECT coalesce(t.title_key, c.title_key) AS title_key,
       coalesce(t.n_titles, 0) AS n_titles, coalesce(c.n_comments, 0) AS n_comments
FROM t FULL OUTER JOIN c ON t.title_key = c.title_key
"""


def title_activity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles ranked by stored comments."""
    return ops.title_activity_ranking(catalog(spark, data_dir), comments(spark, data_dir))


TITLE_ACTIVITY_RANKING_SQL = r"""
WITH k AS (SELECT id, title, regexp_replace(replace(title, ' ', '_'), '[^\p{L}\p{N}_]', '', 'g') AS title_key
           FROM show_info),
c AS (SELECT title_key, count(*) AS n_comments, count(DISTINCT episode) AS n_episodes FROM danmu GROUP BY 1),
j AS (SELECT k.id, k.title, k.title_key, coalesce(c.n_comments, 0) AS n_comments,
             coalesce(c.n_episodes, 0) AS n_episodes
      FROM k LEFT JOIN c ON k.title_key = c.title_key)
SELECT id, title, title_key, n_comments, n_episodes,
       CAST(row_number() OVER (ORDER BY n_comments DESC, title COLLATE "C" ASC, id ASC) AS INTEGER) AS rank
FROM j
"""


def activity_by_type_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per catalog type and nation."""
    return ops.activity_by_type_nation(catalog(spark, data_dir), comments(spark, data_dir))


ACTIVITY_BY_TYPE_NATION_SQL = r"""
WITH k AS (SELECT id, type, nation, regexp_replace(replace(title, ' ', '_'), '[^\p{L}\p{N}_]', '', 'g') AS title_key
           FROM show_info),
c AS (SELECT title_key, count(*) AS n FROM danmu GROUP BY 1),
p AS (SELECT DISTINCT title_key, type, nation FROM k),
counts AS (SELECT p.type, p.nation, sum(c.n) AS n_comments FROM c LEFT JOIN p ON c.title_key = p.title_key
           GROUP BY 1, 2),
titles AS (SELECT k.type, k.nation, count(DISTINCT k.id) AS n_titles FROM k
           WHERE k.title_key IN (SELECT title_key FROM c) GROUP BY 1, 2)
SELECT counts.type, counts.nation, CAST(counts.n_comments AS BIGINT) AS n_comments,
       coalesce(titles.n_titles, 0) AS n_titles
FROM counts LEFT JOIN titles ON counts.type IS NOT DISTINCT FROM titles.type
                            AND counts.nation IS NOT DISTINCT FROM titles.nation
WHERE counts.n_comments > 0
"""
