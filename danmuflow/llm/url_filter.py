"""URL filters: explicit rules first, a trained classifier for every other address.

The classifier is a logistic regression on hashed character n-grams of host and path, so it
recognises parts of names (``casino``, ``-bets``) in hosts it has never seen. It learns from a
small table of labelled addresses.

Defined results: an address without ``://`` and a null one have an empty host and path; no
rule fits them and the classifier judges the empty name. Of several fitting rules the longest
wins, and of equally long ones the first listed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = (3, 4, 5)
SLOTS = 1 << 14


def with_parts(pages: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z in lower case) and ``path`` of ``url``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns({"host": F.translate(host, upper, upper.lower()),
                              "path": F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)})


def _grams(name: str, tag: str) -> Column:
    """The n-grams of one part, marked with the part and its ends."""
    framed = F.concat(F.lit("^"), F.lower(name), F.lit("$"))

    def of(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(framed) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(tag), F.substring(framed, i, F.lit(n))))

    return F.concat(*[of(n) for n in SIZES])


def _features(pages: DataFrame) -> DataFrame:
    return pages.withColumn("_grams", F.concat(_grams("host", "h"), _grams("path", "p")))


def train_url_classifier(labelled: DataFrame, strength: float = 0.01) -> PipelineModel:
    """Fits on a small table of ``url`` and ``blocked`` (1 or 0)."""
    rows = with_parts(labelled).withColumn("label", F.col("blocked").cast("double"))
    tf = HashingTF(numFeatures=SLOTS, binary=True, inputCol="_grams", outputCol="_vector")
    regression = LogisticRegression(featuresCol="_vector", regParam=strength, maxIter=100,
                                    rawPredictionCol="_raw", probabilityCol="_chance", predictionCol="_class")
    return PipelineModel([tf, regression.fit(tf.transform(_features(rows)))])


def _fits(rule: str) -> Column:
    """Whether a rule ``host/path`` covers the page's host, or a parent of it, and the start of its path."""
    host, _, path = rule.partition("/")
    return (F.endswith(F.concat(F.lit("."), F.col("host")), F.lit("." + host))
            & F.startswith(F.col("path"), F.lit("/" + path)))


def judge_urls(pages: DataFrame, model: PipelineModel, allow: Sequence[str] = (), block: Sequence[str] = (),
               threshold: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` if any, ``spam`` (the classifier's
    probability) and ``verdict``."""
    rules = sorted([(r, "allow") for r in allow] + [(r, "block") for r in block], key=lambda r: -len(r[0]))
    pages = pages.drop("host", "path", "rule", "spam", "verdict")
    scored = model.transform(_features(with_parts(pages))).withColumn("spam", vector_to_array("_chance")[1])
    none = F.lit(None).cast("string")
    rule = F.coalesce(*[F.when(_fits(r), F.lit(r)) for r, _ in rules], none)
    ruled = F.coalesce(*[F.when(_fits(r), F.lit(v)) for r, v in rules], none)
    return scored.select(*pages.columns, "host", "path", rule.alias("rule"), "spam",
                         F.coalesce(ruled, F.when(F.col("spam") >= threshold, "block").otherwise("allow"))
                         .alias("verdict"))
