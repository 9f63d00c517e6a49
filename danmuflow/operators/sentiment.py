"""Sentiment: a character naive Bayes classifier fitted with Spark ML, scoring of
comments, and per-title or per-episode reports with their reusable store.

Scoring is a map-side ``transform``: the fitted vocabulary and class weights are
broadcast inside the model, so comments are labelled where they lie, with no
shuffle and no Python. Reports are aggregates over the scored rows; the top texts
of a class are ranked with a limit that Spark applies before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from danmuflow.functions.partitioning import spread
from danmuflow.functions.ranking import top_n_per_group
from danmuflow.operators.features import train_test_split
from danmuflow.operators.text_functions import Load, with_text_result
from danmuflow.session import work_dir

MAX_CHARS = 180
POSITIVE = "positive"
UNKNOWN_LABEL, POSITIVE_LABEL, NEGATIVE_LABEL = "未知", "正面", "负面"  # unknown, positive, negative
TOP_TEXTS = 20


def usable(labeled: DataFrame) -> DataFrame:
    """Rows with a non-empty text and a label; labels compare exactly."""
    return labeled.where(F.col("evaluation").isNotNull() & (F.length("evaluation") > 0)
                         & F.col("label").isNotNull())


TEXT = "_text"  # the column a fitted model reads


def features_stage(max_chars: int = MAX_CHARS) -> SQLTransformer:
    """The last ``max_chars`` code points of the text as ``chars``."""
    a = f"regexp_extract_all({TEXT}, '(?s).', 0)"
    return SQLTransformer(statement=(
        f"SELECT *, slice({a}, greatest(size({a}) - {max_chars} + 1, 1), {max_chars}) AS chars FROM __THIS__"))


def train_classifier(train: DataFrame, text_col: str = "evaluation", max_chars: int = MAX_CHARS,
                     smoothing: float = 1.0) -> PipelineModel:
    """Fits character counts and multinomial naive Bayes on the training rows.

    The returned model holds its vocabulary, label index and encoding settings
    and maps a text column to ``predicted`` (one of the training labels).
    """
    prep = features_stage(max_chars)
    counts = CountVectorizer(inputCol="chars", outputCol="features", minDF=1.0, vocabSize=1 << 21)
    labels = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc")
    nb = NaiveBayes(featuresCol="features", labelCol="label_idx", smoothing=smoothing, modelType="multinomial")
    fitted = Pipeline(stages=[prep, counts, labels, nb]).fit(train.withColumn(TEXT, F.col(text_col)))
    label_model = fitted.stages[2]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=label_model.labels)
    return PipelineModel(stages=[*fitted.stages, to_label])


def predict(model: PipelineModel, df: DataFrame, text_col: str) -> DataFrame:
    """Adds ``predicted`` to every row of ``df``."""
    prep, counts, _labels, nb, to_label = model.stages
    out = PipelineModel(stages=[prep, counts, nb, to_label]).transform(df.withColumn(TEXT, F.col(text_col)))
    return out.drop(TEXT, "chars", "features", "rawPrediction", "probability", "prediction")


def model_labels(model: PipelineModel) -> list[str]:
    return list(model.stages[2].labels)


def fit_and_predict(labeled: DataFrame, seed: int = 42) -> tuple[PipelineModel, DataFrame]:
    """Fits on the usable training rows and predicts the usable test rows."""
    split = train_test_split(usable(labeled), seed)
    model = train_classifier(split.where(F.col("split") == "train"))
    test = split.where(F.col("split") == "test").select("id", "evaluation", "label")
    return model, predict(model, test, "evaluation").select("id", "label", "predicted")


def evaluate(predictions: DataFrame) -> DataFrame:
    """``(n_test, n_correct, accuracy, majority_accuracy)`` of hold-out predictions."""
    per_label = predictions.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    top = per_label.agg(F.max("_n").alias("_majority"))
    totals = predictions.agg(F.count(F.lit(1)).alias("n_test"),
                             F.count_if(F.col("predicted") == F.col("label")).alias("n_correct"))
    return totals.crossJoin(top).select(
        "n_test", "n_correct",
        F.coalesce(F.try_divide(F.col("n_correct"), F.col("n_test")), F.lit(0.0)).cast("double").alias("accuracy"),
        F.coalesce(F.try_divide(F.col("_majority"), F.col("n_test")), F.lit(0.0)).cast("double")
        .alias("majority_accuracy"))


def score_sentiment(comments: DataFrame, model: PipelineModel, keep: Sequence[str] = ("title_key", "episode"),
                    positive_label: str = POSITIVE) -> DataFrame:
    """``(id, *keep, sentiment)`` for comments with at least one code point:
    'positive' when the predicted label is ``positive_label``, else 'negative'."""
    rows = spread(comments.where(F.length("content") > 0).select("id", *keep, "content"))
    scored = predict(model, rows, "content")
    sentiment = F.when(F.col("predicted") == F.lit(positive_label), "positive").otherwise("negative")
    return scored.select("id", *keep, "content", sentiment.alias("sentiment"))


def sentiment_distribution(comments: DataFrame, model: PipelineModel, by: Sequence[str] = ("title_key",)
                           ) -> DataFrame:
    """Rows per group labelled unknown (empty text), positive or negative."""
    scored = score_sentiment(comments, model, keep=by)
    labelled = scored.select(*by, F.when(F.col("sentiment") == "positive", POSITIVE_LABEL)
                             .otherwise(NEGATIVE_LABEL).alias("sentiment"))
    empty = comments.where(F.length("content") == 0).select(*by, F.lit(UNKNOWN_LABEL).alias("sentiment"))
    return (labelled.unionByName(empty).groupBy(*by, "sentiment")
            .agg(F.count(F.lit(1)).alias("n_comments")))


def shares(scored: DataFrame, groups: DataFrame, by: Sequence[str]) -> DataFrame:
    """Positive and negative shares of scored rows for every group of ``groups``."""
    counts = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n_scored"),
                                     F.count_if(F.col("sentiment") == "positive").alias("_pos"))
    joined = groups.join(counts, list(by), "left")
    n = F.coalesce(F.col("n_scored"), F.lit(0)).cast("bigint")
    pos = F.coalesce(F.try_divide(F.col("_pos"), F.col("n_scored")), F.lit(0.0)).cast("double")
    neg = F.coalesce(F.try_divide(F.col("n_scored") - F.col("_pos"), F.col("n_scored")), F.lit(0.0)).cast("double")
    return joined.select(*by, n.alias("n_scored"), pos.alias("positive"), neg.alias("negative"))


def sentiment_ratio(comments: DataFrame, model: PipelineModel, by: Sequence[str] = ("title_key",)) -> DataFrame:
    """``(by..., n_scored, positive, negative)`` for every group of the comments."""
    groups = comments.select(*by).distinct()
    return shares(score_sentiment(comments, model, keep=by), groups, by)


def text_counts(scored: DataFrame, by: Sequence[str] = ("title_key",)) -> DataFrame:
    """``(by..., sentiment, content, n, _first)``: each exact text's count and
    smallest id per group and class, the one aggregate reports are built from."""
    return scored.groupBy(*by, "sentiment", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("_first"))


def top_texts(texts: DataFrame, by: Sequence[str] = ("title_key",), n: int = TOP_TEXTS) -> DataFrame:
    ranked = top_n_per_group(texts, [*by, "sentiment"], [F.desc("n"), F.asc("_first")], n)
    return ranked.select(*by, "sentiment", F.col("rank").cast("int"), "content", "n")


def top_comments(scored: DataFrame, by: Sequence[str] = ("title_key",), n: int = TOP_TEXTS) -> DataFrame:
    """The ``n`` most frequent exact texts per group and sentiment, ties to the
    text seen first (smallest id)."""
    return top_texts(text_counts(scored, by), by, n)


def sentiment_report(comments: DataFrame, model: PipelineModel, by: Sequence[str] = ("title_key",),
                     episode=None) -> DataFrame:
    """One row per group: the two shares and the top texts of each class in rank
    order; ``episode`` optionally restricts the rows to one episode.

    Comments are scored once: the per-text counts (one row per distinct text of
    a group and class) are checkpointed to the work folder and feed both the
    shares and the ranking.
    """
    if episode is not None and not (isinstance(episode, str) and episode.lower() == "all"):
        comments = comments.where(F.col("episode") == F.lit(int(episode)))
    work_dir(comments.sparkSession)
    texts = text_counts(score_sentiment(comments, model, keep=by), by).checkpoint(eager=True)
    per_class = texts.groupBy(*by).agg(F.sum("n").alias("n_scored"),
                                       F.sum(F.when(F.col("sentiment") == "positive", F.col("n"))
                                             .otherwise(0)).alias("_pos"))
    groups = comments.select(*by).distinct()
    ratio = groups.join(per_class, list(by), "left").select(
        *by,
        F.coalesce(F.try_divide(F.col("_pos"), F.col("n_scored")), F.lit(0.0)).cast("double").alias("positive"),
        F.coalesce(F.try_divide(F.col("n_scored") - F.col("_pos"), F.col("n_scored")), F.lit(0.0)).cast("double")
        .alias("negative"))
    top = top_texts(texts, by)
    lists = top.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.when(F.col("sentiment") == "positive", F.struct("rank", "content"))))
        .alias("_p"),
        F.array_sort(F.collect_list(F.when(F.col("sentiment") == "negative", F.struct("rank", "content"))))
        .alias("_n"))
    empty = F.array().cast("array<string>")
    return (ratio.join(lists, list(by), "left")
            .select(*by, "positive", "negative",
                    F.coalesce(F.transform("_p", lambda x: x["content"]), empty).alias("top_positive"),
                    F.coalesce(F.transform("_n", lambda x: x["content"]), empty).alias("top_negative")))


def compare_models(comments: DataFrame, model: PipelineModel, own: Load, by: Sequence[str] = ("title_key",)) -> DataFrame:
    """``(by..., classifier, own, n_comments)``: how often each pair of labels falls on one comment.

    ``own`` is a caller's model (see ``text_functions``); both models read the comments where they lie.
    """
    scored = score_sentiment(comments, model, keep=by).withColumnRenamed("sentiment", "classifier")
    return (with_text_result(scored, own, "own", "string").groupBy(*by, "classifier", "own")
            .agg(F.count(F.lit(1)).alias("n_comments")))


def held_out_accuracy(labeled: DataFrame, model: PipelineModel, own: Load, seed: int = 42) -> DataFrame:
    """The accuracy row of ``evaluate`` for both models (``classifier``, ``own``) on texts that the classifier
    did not learn from."""
    test = train_test_split(usable(labeled), seed).where(F.col("split") == "test").select("id", "evaluation", "label")
    predictions = {"classifier": predict(model, test, "evaluation"),
                   "own": with_text_result(test, own, "predicted", "string", text="evaluation")}
    rows = [evaluate(p.select("id", "label", "predicted")).select(F.lit(name).alias("model"), "*") for name, p in predictions.items()]
    return rows[0].union(rows[1])


def lexicon_sentiment(comments: DataFrame, scorer: Load) -> DataFrame:
    """Per title, the shares of non-empty comments that a word score puts above, below and at 0, and their mean score."""
    rows = with_text_result(comments.select("title_key", "content"), scorer, "score", "bigint")
    said = F.length("content") > 0
    n = F.count_if(said)
    share = lambda found: F.coalesce(F.try_divide(F.count_if(said & found), n), F.lit(0.0))
    return rows.groupBy("title_key").agg(
        n.alias("n_scored"), share(F.col("score") > 0).alias("positive"), share(F.col("score") < 0).alias("negative"),
        share(F.col("score") == 0).alias("neutral"), F.avg(F.when(said, F.col("score"))).alias("avg_score"))
