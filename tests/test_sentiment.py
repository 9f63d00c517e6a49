"""Character features, the classifier and the sentiment reports: exact rules on
made-up rows, laws and hold-out accuracy on the stored tables."""

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from danmuflow.operators import features as FE
from danmuflow.operators import report_store as RS
from danmuflow.operators import sentiment as M
from danmuflow.plans import sentiment as J
from danmuflow.sources import tables


@pytest.fixture(scope="module")
def d():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def model(spark, d):
    return J.fitted_model(spark, d)


def test_encode_variants(spark):
    vocab = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "token string, token_id int")
    texts = spark.createDataFrame([(1, "abcab"), (2, "axb"), (3, "")], "id long, evaluation string")
    got = {r.id: r.ids for r in FE.encode_sequences(texts, vocab, max_len=3).collect()}
    assert got == {1: [3, 1, 2], 2: [1, 2, 0], 3: [0, 0, 0]}
    before = {r.id: r.ids for r in FE.encode_sequences(texts, vocab, 4, padding="before").collect()}
    assert before[2] == [0, 0, 1, 2]
    zero = {r.id: r.ids for r in FE.encode_sequences(texts, vocab, 4, unknown="zero").collect()}
    assert zero[2] == [1, 0, 2, 0]


def test_vocabulary_and_round_trip(spark, d):
    lab = tables.labeled(spark, d)
    rows = lab.collect()
    vocab = FE.char_vocabulary(lab)
    v = {r.token: r.token_id for r in vocab.collect()}
    assert set(v) == {c for r in rows if r.evaluation is not None for c in r.evaluation}
    assert sorted(v.values()) == list(range(1, len(v) + 1))
    enc = FE.encode_sequences(lab, vocab)
    dec = {r.id: r.text for r in FE.decode_sequences(enc, vocab).collect()}
    for r in rows:
        if r.evaluation is not None:
            assert dec[r.id] == r.evaluation[-180:]
    for r in enc.collect():
        assert len(r.ids) == 180
        nz = [x for x in r.ids if x]
        assert r.ids[:len(nz)] == nz


def test_split_rule(spark, d):
    got = {r.id: r.split for r in J.train_test_split(spark, d).collect()}
    for i, s in got.items():
        h = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16)
        assert s == ("test" if h % 10 == 0 else "train")


def test_label_index_first_appearance(spark):
    df = spark.createDataFrame([(5, "x", "neg"), (2, "y", "pos"), (9, "z", "pos"), (7, "w", None)],
                               "id long, evaluation string, label string")
    assert {r.label: r.label_id for r in FE.index_labels(df).collect()} == {"pos": 0, "neg": 1}


def test_holdout_beats_majority(spark, d):
    row = J.evaluate_classifier(spark, d).first()
    assert row.n_test > 0 and row.accuracy > row.majority_accuracy


def test_saved_model_scores_without_training_data(spark, model, tmp_path):
    path = str(tmp_path / "m")
    model.write().save(path)
    from pyspark.ml import PipelineModel
    loaded = PipelineModel.load(path)
    # Made-up comments for the test.
    df = spark.createDataFrame([(1, "k", 1, "好看好看"), (2, "k", 1, "好看好看"), (3, "k", 1, "")],
                               "id long, title_key string, episode int, content string")
    got = {r.id: r.sentiment for r in M.score_sentiment(df, loaded).collect()}
    assert set(got) == {1, 2} and got[1] == got[2]


def test_reports_laws(spark, d, model):
    comments = tables.comments(spark, d)
    scored = M.score_sentiment(comments, model, keep=("title_key",)).collect()
    per_title = Counter(r.title_key for r in scored)
    ratio = {r.title_key: r for r in J.sentiment_ratio(spark, d).collect()}
    for k, r in ratio.items():
        assert r.n_scored == per_title.get(k, 0)
        if r.n_scored:
            assert abs(r.positive + r.negative - 1) < 1e-12
    texts = Counter((r.title_key, r.sentiment, r.content) for r in scored)
    first = {}
    for r in scored:
        key = (r.title_key, r.sentiment, r.content)
        first[key] = min(first.get(key, r.id), r.id)
    top = J.top_comments(spark, d).collect()
    for r in top:
        assert texts[(r.title_key, r.sentiment, r.content)] == r.n
    expected = {}
    for (k, s, c), n in texts.items():
        expected.setdefault((k, s), []).append((-n, first[(k, s, c)], c))
    for (k, s), items in expected.items():
        want = [c for _, _, c in sorted(items)[:20]]
        got = [r.content for r in sorted(top, key=lambda r: r.rank) if r.title_key == k and r.sentiment == s]
        assert got == want
    report = {r.title_key: r for r in J.sentiment_report(spark, d).collect()}
    for k, r in report.items():
        assert r.top_positive == [c for _, _, c in sorted(expected.get((k, "positive"), []))[:20]]
        assert r.top_negative == [c for _, _, c in sorted(expected.get((k, "negative"), []))[:20]]
        assert abs(r.positive - ratio[k].positive) < 1e-12
    dist = J.sentiment_distribution(spark, d).collect()
    rows = Counter(r.title_key for r in comments.select("title_key").collect())
    sums = Counter()
    for r in dist:
        sums[r.title_key] += r.n_comments
    assert sums == rows


def test_report_store_reuse(spark, d, model, tmp_path):
    comments = tables.comments(spark, d)
    store = str(tmp_path / "reports")
    first, n1 = RS.cached_sentiment_report(spark, comments, model, store)
    second, n2 = RS.cached_sentiment_report(spark, comments, model, store)
    assert n1 > 0 and n2 == 0
    expected = M.sentiment_report(comments, model)
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, expected.collect()))
    _, n3 = RS.cached_sentiment_report(spark, comments, model, store, use_cache=False)
    assert n3 == n1


def test_fingerprint_separates_concatenations(spark):
    # Made-up texts for the test.
    a = spark.createDataFrame([(1, "t", "ab"), (2, "t", "c")], "id long, title_key string, content string")
    b = spark.createDataFrame([(1, "t", "a"), (2, "t", "bc")], "id long, title_key string, content string")
    assert RS.fingerprints(a, "m").first().fingerprint != RS.fingerprints(b, "m").first().fingerprint
    dup = a.unionByName(a)
    assert RS.fingerprints(dup, "m").first().fingerprint != RS.fingerprints(a, "m").first().fingerprint


def test_ratio_zero_without_rows(spark, model):
    empty = spark.createDataFrame([(1, "t", 1, "")], "id long, title_key string, episode int, content string")
    r = M.sentiment_ratio(empty, model).first()
    assert (r.n_scored, r.positive, r.negative) == (0, 0.0, 0.0)
    rep = M.sentiment_report(empty, model).first()
    assert rep.top_positive == [] and rep.top_negative == []
    assert M.sentiment_distribution(empty, model).where(F.col("sentiment") == "未知").first().n_comments == 1


def test_report_store_skips_unreadable_files(spark, d, model, tmp_path):
    comments = tables.comments(spark, d)
    store = tmp_path / "reports"
    _, n1 = RS.cached_sentiment_report(spark, comments, model, str(store))
    # A deliberately corrupted store file, made up for the test.
    (store / "part-99999-broken.parquet").write_bytes(b"PAR1 not really parquet")
    result, n2 = RS.cached_sentiment_report(spark, comments, model, str(store))
    assert n2 == 0 and result.count() == n1


def test_report_job_scores_nothing_the_second_time(spark, d, monkeypatch):
    first = sorted(map(tuple, J.cached_sentiment_report(spark, d).collect()))
    J._MODELS.clear()  # as in a new session: the model is fitted again
    monkeypatch.setattr(RS, "sentiment_report", None)
    assert sorted(map(tuple, J.cached_sentiment_report(spark, d).collect())) == first
