"""Words that comments use but the lexicon lacks, found by how their characters keep together.

A run of Han characters is taken for a word if it occurs often, if its parts occur together far
more often than by chance (cohesion), and if many different characters stand before and after it
(freedom). Everything is counted in joins and aggregates that combine before they shuffle: the
first pass counts all runs, the second looks at the neighbours of those that held together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from danmuflow.functions.partitioning import spread
from danmuflow.session import written

HAN = r"\p{IsHan}+"
CHARACTER = "(?s)."
LONGEST = 4  # characters of a word; a word has two at least


def _places(texts: DataFrame, text: str, sizes: range) -> DataFrame:
    """``(word, before, after)`` for every run of ``sizes`` successive characters; no character is the empty text."""
    chars = texts.select(F.regexp_extract_all(F.col(text), F.lit(CHARACTER), 0).alias("chars"))
    at = lambda step: F.get("chars", F.col("i") + step)
    words = F.array(*[F.struct(F.concat(*map(at, range(size))).alias("word"), at(size).alias("after")) for size in sizes])
    return (chars.select("chars", F.posexplode("chars").alias("i", "first"))
            .select(at(-1).alias("before"), F.inline(words)).where(F.col("word").isNotNull())
            .select("word", F.coalesce("before", F.lit("")).alias("before"), F.coalesce("after", F.lit("")).alias("after")))


def discover_words(comments: DataFrame, lexicon: DataFrame, min_n: int = 5, min_cohesion: float = 10.0,
                   min_freedom: float = 1.0) -> DataFrame:
    """``(word, n, cohesion, freedom)`` for runs of 2 to 4 Han characters that are no lexicon word.

    ``n`` counts all places, repeated comments included. ``cohesion`` is the smallest ratio, over all
    cuts of the run in two, between how often the parts stand together and how often chance would put
    them there. ``freedom`` is the entropy of the characters before or after, whichever is smaller.
    """
    texts = spread(comments.select("content"))
    han = texts.select(F.explode(F.regexp_extract_all("content", F.lit(HAN), 0)).alias("run"))
    counted = written(_places(han, "run", range(1, LONGEST + 1)).groupBy("word").agg(F.count(F.lit(1)).alias("n")), "runs")
    # A part occurs wherever its word does, so the parts of every word that is left are here too.
    total = counted.where(F.length("word") == 1).agg(F.sum("n").cast("double")).first()[0]
    often = counted.where(F.col("n") >= min_n)
    part = lambda name: often.select(F.col("word").alias(name), F.col("n").cast("double").alias(f"n_{name}"))
    cuts = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.struct(
        F.substring("word", F.lit(1), i).alias("head"), F.substring("word", i + 1, F.lit(LONGEST)).alias("tail")))
    held = written(often.where(F.length("word") > 1).join(lexicon.select("word"), "word", "left_anti")
            .select("word", "n", F.inline(cuts)).join(part("head"), "head").join(part("tail"), "tail")
            .groupBy("word", "n").agg(F.min(F.lit(total) * F.col("n") / (F.col("n_head") * F.col("n_tail"))).alias("cohesion"))
            .where(F.col("cohesion") >= min_cohesion), "candidates")
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("neighbour")) for side in ("before", "after")])
    share = F.col("c") / F.col("n")
    freedom = (_places(texts, "content", range(2, LONGEST + 1)).join(held.select("word", "n"), "word")
               .select("word", "n", F.inline(sides)).groupBy("word", "n", "side", "neighbour").agg(F.count(F.lit(1)).alias("c"))
               .groupBy("word", "side").agg(F.sum(-share * F.log(share)).alias("entropy"))
               .groupBy("word").agg(F.min("entropy").alias("freedom")))
    return held.join(freedom.where(F.col("freedom") >= min_freedom), "word").select("word", "n", "cohesion", "freedom")
