"""The title catalog: listing, search, lookup, storage keys and how catalog titles
line up with stored comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from danmuflow.functions.keys import title_key
from danmuflow.functions.ranking import global_row_number

ALL_TYPES = "全部"  # the catalog's own word for "every type"


def list_titles(catalog: DataFrame, type_: str | None = ALL_TYPES) -> DataFrame:
    """Catalog rows of one exact type; ``全部`` or ``None`` lists them all."""
    if type_ is None or type_ == ALL_TYPES:
        return catalog
    return catalog.where(F.col("type") == F.lit(type_))


def _require_keyword(keyword: str | None) -> str:
    if keyword is None or keyword == "":
        raise ValueError("search keyword must not be empty")
    return keyword


def search_titles(catalog: DataFrame, keyword: str, type_: str | None = None) -> DataFrame:
    """``(id, title, type)`` of titles holding ``keyword`` as a literal,
    case-sensitive substring, optionally of one exact type."""
    kw = _require_keyword(keyword)
    out = catalog.where(F.col("title").contains(F.lit(kw)))
    if type_ is not None:
        out = out.where(F.col("type") == F.lit(type_))
    return out.select("id", "title", "type")


def _folded(text: Column) -> Column:
    """Lower case letter by letter: a final sigma is the same letter as any other."""
    return F.translate(F.lower(text), "ς", "σ")


def search_titles_like(catalog: DataFrame, keyword: str, type_: str | None = None) -> DataFrame:
    """Title search with ``keyword`` as a wildcard pattern (``%`` any run, ``_`` one
    character, no escapes), matched anywhere in the title, ignoring letter case."""
    kw = _require_keyword(keyword)
    # Spark's LIKE escapes with a backslash; double it so a backslash stays literal.
    pattern = "%" + kw.lower().replace("ς", "σ").replace("\\", "\\\\") + "%"
    out = catalog.where(_folded(F.col("title")).like(pattern))
    if type_ is not None:
        out = out.where(F.col("type") == F.lit(type_))
    return out.select("id", "title", "type")


def lookup_title(catalog: DataFrame, title: str) -> DataFrame:
    """The catalog row whose title equals ``title`` exactly, or no row."""
    return catalog.where(F.col("title") == F.lit(title))


def title_keys(catalog: DataFrame) -> DataFrame:
    """``(id, title, title_key)`` for every catalog row."""
    return catalog.select("id", "title", title_key("title").alias("title_key"))


def title_key_collisions(titles: DataFrame) -> DataFrame:
    """Keys shared by two or more distinct titles of the ``title`` column.

    ``titles`` lists the sorted distinct titles of the key. Keys are grouped
    after a distinct on (key, title), so a key's list holds distinct titles only.
    """
    distinct = titles.select("title").where(F.col("title").isNotNull()).distinct()
    keyed = distinct.select(title_key("title").alias("title_key"), "title")
    counted = keyed.groupBy("title_key").agg(F.count(F.lit(1)).alias("n_titles"))
    shared = counted.where(F.col("n_titles") >= 2)
    return (keyed.join(shared.select("title_key"), "title_key", "left_semi")
            .groupBy("title_key")
            .agg(F.sort_array(F.collect_list("title")).alias("titles"))
            .select("title_key", F.size("titles").alias("n_titles"), "titles"))


def comment_key_stats(comments: DataFrame) -> DataFrame:
    """``(title_key, n_comments, n_episodes)`` per comment key, one aggregate."""
    return comments.groupBy("title_key").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count_distinct("episode").alias("n_episodes"))


def catalog_coverage(catalog: DataFrame, comments: DataFrame) -> DataFrame:
    """Titles and comments per key, keys of either side included."""
    cat = title_keys(catalog).groupBy("title_key").agg(F.count(F.lit(1)).alias("n_titles"))
    com = comments.groupBy("title_key").agg(F.count(F.lit(1)).alias("n_comments"))
    return (cat.join(com, "title_key", "full_outer")
            .select("title_key",
                    F.coalesce("n_titles", F.lit(0)).cast("bigint").alias("n_titles"),
                    F.coalesce("n_comments", F.lit(0)).cast("bigint").alias("n_comments")))


def title_activity_ranking(catalog: DataFrame, comments: DataFrame) -> DataFrame:
    """Every catalog title with its key's comment and episode counts, ranked by
    comments descending, then title, then id."""
    stats = comment_key_stats(comments)
    rows = (title_keys(catalog).join(stats, "title_key", "left")
            .select("id", "title", "title_key",
                    F.coalesce("n_comments", F.lit(0)).cast("bigint").alias("n_comments"),
                    F.coalesce("n_episodes", F.lit(0)).cast("bigint").alias("n_episodes")))
    ranked = global_row_number(rows, [F.desc("n_comments"), F.asc("title"), F.asc("id")], name="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def activity_by_type_nation(catalog: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments per catalog (type, nation) of their title.

    Comments are first counted per key, so the join with the catalog sees one
    row per key rather than one per comment. A key linked to several catalog rows
    counts once per distinct (type, nation); an unlinked key counts under nulls.
    """
    per_key = comments.groupBy("title_key").agg(F.count(F.lit(1)).alias("n"))
    cat = title_keys(catalog.select("id", "title", "type", "nation")).join(
        catalog.select("id", "type", "nation"), "id")
    pairs = cat.select("title_key", "type", "nation").distinct()
    linked = per_key.join(pairs, "title_key", "left")
    counts = linked.groupBy("type", "nation").agg(F.sum("n").cast("bigint").alias("n_comments"))
    commented = cat.join(per_key.select("title_key"), "title_key", "left_semi")
    titles = commented.groupBy("type", "nation").agg(F.count_distinct("id").alias("n_titles"))
    return (counts.join(titles, ["type", "nation"], "left")
            .select("type", "nation", "n_comments",
                    F.coalesce("n_titles", F.lit(0)).cast("bigint").alias("n_titles"))
            .where(F.col("n_comments") > 0))
