"""Sentiment jobs: character features, the classifier fitted on the labelled
texts, scoring of stored comments and the per-title reports.

The classifier is fitted once per session and content of the labelled texts, saved below
the work folder and loaded back, so every scoring job uses a model read from storage
rather than one held only in memory.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from danmuflow.operators import features as FE
from danmuflow.operators import report_store as RS
from danmuflow.operators import sentiment as M
from danmuflow.operators.text import labels_of, word_scorer
from danmuflow.operators.text_functions import Load
from danmuflow.session import run_dir, work_dir
from danmuflow.sources import tables

_MODELS: dict[tuple, tuple[PipelineModel, str]] = {}


def fitted_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The classifier fitted on the training split of the labelled texts."""
    key = (spark.sparkContext.applicationId, *tables.content_mark(tables.labeled(spark, data_dir)))
    if key not in _MODELS:
        model, _ = M.fit_and_predict(tables.labeled(spark, data_dir))
        path = f"{run_dir(spark, 'model')}/model"
        model.write().overwrite().save(path)
        _MODELS[key] = (PipelineModel.load(path), path)
    return _MODELS[key][0]


def char_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct characters of the labelled texts numbered from 1."""
    return FE.char_vocabulary(tables.labeled(spark, data_dir))


CHAR_VOCABULARY_SQL = r"""
WITH c AS (SELECT DISTINCT unnest(regexp_extract_all(evaluation, '(?s).')) AS token
           FROM rated_texts WHERE evaluation IS NOT NULL)
SELECT token, CAST(row_number() OVER (ORDER BY token) AS INTEGER) AS token_id FROM c
"""


ENCODE_SEQUENCES_SQL = r"""
WITH c AS (SELECT DISTINCT unnest(regexp_extract_all(evaluation, '(?s).')) AS token
           FROM rated_texts WHERE evaluation IS NOT NULL),
v AS (SELECT token, CAST(row_number() OVER (ORDER BY token) AS INTEGER) AS token_id FROM c),
t AS (SELECT id, regexp_extract_all(evaluation, '(?s).') AS chars FROM rated_texts WHERE evaluation IS NOT NULL),
x AS (SELECT id, unnest(chars) AS token, unnest(generate_series(1, len(chars))) AS pos FROM t),
s AS (SELECT x.id, list(v.token_id ORDER BY x.pos) AS ids FROM x JOIN v ON x.token = v.token GROUP BY x.id),
k AS (SELECT t.id, coalesce(s.ids, []::INTEGER[]) AS ids FROM t LEFT JOIN s ON t.id = s.id),
l AS (SELECT id, CASE WHEN len(ids) > 180 THEN ids[len(ids) - 179:] ELSE ids END AS ids FROM k)
SELECT id, list_concat(ids, list_transform(range(180 - len(ids)), lambda z: 0)::INTEGER[]) AS ids FROM l
"""


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label ids from 0 in order of first appearance in the labelled texts."""
    return FE.index_labels(tables.labeled(spark, data_dir))


INDEX_LABELS_SQL = """
SELECT label, CAST(row_number() OVER (ORDER BY min(id)) - 1 AS INTEGER) AS label_id
FROM rated_texts WHERE label IS NOT NULL GROUP BY label
"""


def encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled text as 180 character ids, zeros after."""
    lab = tables.labeled(spark, data_dir)
    return FE.encode_sequences(lab, FE.char_vocabulary(lab).checkpoint(eager=True))


def decode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded labelled texts turned back into text."""
    lab = tables.labeled(spark, data_dir)
    vocab = FE.char_vocabulary(lab).checkpoint(eager=True)
    return FE.decode_sequences(FE.encode_sequences(lab, vocab), vocab)


DECODE_SEQUENCES_SQL = """
SELECT id, right(evaluation, 180) AS text FROM rated_texts WHERE evaluation IS NOT NULL
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded train or test split of every labelled text."""
    return FE.train_test_split(tables.labeled(spark, data_dir)).select("id", "split")


TRAIN_TEST_SPLIT_SQL = """
SELECT id, CASE WHEN ('0x' || substr(md5(concat('42:', CAST(id AS VARCHAR))), 1, 8))::BIGINT % 10 = 0
                THEN 'test' ELSE 'train' END AS split
FROM rated_texts
"""


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of the classifier fitted on the training rows."""
    model = fitted_model(spark, data_dir)
    split = FE.train_test_split(M.usable(tables.labeled(spark, data_dir)))
    test = split.where(F.col("split") == "test").select("id", "evaluation", "label")
    return M.predict(model, test, "evaluation").select("id", "label", "predicted")


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy next to the majority-class share."""
    return M.evaluate(train_classifier(spark, data_dir))


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty stored comment labelled positive or negative."""
    scored = M.score_sentiment(tables.comments(spark, data_dir), fitted_model(spark, data_dir))
    return scored.select("id", "title_key", "episode", "sentiment")


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per title that are unknown, positive or negative."""
    return M.sentiment_distribution(tables.comments(spark, data_dir), fitted_model(spark, data_dir))


def sentiment_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative shares per title."""
    return M.sentiment_ratio(tables.comments(spark, data_dir), fitted_model(spark, data_dir))


def sentiment_by_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative shares per title and episode."""
    return M.sentiment_ratio(tables.comments(spark, data_dir), fitted_model(spark, data_dir),
                             by=("title_key", "episode"))


def top_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent texts per title and sentiment."""
    scored = M.score_sentiment(tables.comments(spark, data_dir), fitted_model(spark, data_dir),
                               keep=("title_key",))
    return M.top_comments(scored)


def sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares and top texts of each class, one row per title."""
    return M.sentiment_report(tables.comments(spark, data_dir), fitted_model(spark, data_dir))


def cached_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-title reports through the report store of the work folder: only titles whose comments or
    whose model changed since they were last reported, in any session, are scored."""
    result, _ = RS.cached_sentiment_report(spark, tables.comments(spark, data_dir), fitted_model(spark, data_dir),
                                           f"{work_dir(spark)}/sentiment-reports")
    return result


def sentiment_lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-title sentiment from the scored word list."""
    scorer = word_scorer(tables.lexicon(spark, data_dir), tables.word_scores(spark, data_dir))
    return M.lexicon_sentiment(tables.comments(spark, data_dir), scorer)


def compare_sentiment_models(spark: SparkSession, data_dir: str, own: Load | None = None) -> DataFrame:
    """Comments per title and pair of labels that the classifier and ``own`` give them.

    ``own`` is a caller's model; without one it is the scored word list. The accuracy of both on the
    held-out labelled texts is written to a new folder ``model_accuracy-*`` of the work folder.
    """
    own = own or labels_of(word_scorer(tables.lexicon(spark, data_dir), tables.word_scores(spark, data_dir)))
    model = fitted_model(spark, data_dir)
    M.held_out_accuracy(tables.labeled(spark, data_dir), model, own).write.parquet(run_dir(spark, "model_accuracy"))
    return M.compare_models(tables.comments(spark, data_dir), model, own)


def train_sentiment_model(spark: SparkSession, labeled: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """The offline training job over labelled texts already read.

    Writes the vocabulary and label index of the training split, the fitted
    model, and the hold-out accuracy row below ``out_dir``; returns that row.
    """
    rows = labeled.select(F.col("line_no").alias("id") if "line_no" in labeled.columns else F.col("id"),
                          "evaluation", "label")
    split = FE.train_test_split(M.usable(rows), seed)
    train = split.where(F.col("split") == "train")
    FE.char_vocabulary(train).write.mode("overwrite").parquet(f"{out_dir}/vocabulary")
    FE.index_labels(train).write.mode("overwrite").parquet(f"{out_dir}/label_index")
    model = M.train_classifier(train)
    model.write().overwrite().save(f"{out_dir}/model")
    saved = PipelineModel.load(f"{out_dir}/model")
    test = split.where(F.col("split") == "test").select("id", "evaluation", "label")
    report = M.evaluate(M.predict(saved, test, "evaluation").select("id", "label", "predicted"))
    report.write.mode("overwrite").parquet(f"{out_dir}/accuracy")
    return spark.read.parquet(f"{out_dir}/accuracy")
