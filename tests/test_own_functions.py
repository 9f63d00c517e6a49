"""Callers' own segmenters and models, the word score, and new words against plain Python."""

import math
import os
from collections import Counter

import pytest
import regex

from danmuflow.operators import text as text_ops
from danmuflow.operators.new_words import discover_words
from danmuflow.operators.text import tokenize
from danmuflow.operators.text_functions import with_text_result
from danmuflow.plans import sentiment, text
from danmuflow.sources import tables
from tests import brute

FOLDERS = ["sf0.01", "odd"]


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_each_distinct_text_is_passed_once_and_nulls_stay_null(spark):
    def load():
        seen = Counter()

        def lengths(texts):
            seen.update(texts)
            assert max(seen.values()) == 1 and None not in texts
            return [len(t) for t in texts]
        return lengths

    df = spark.createDataFrame([(1, "ab"), (2, None), (3, "ab"), (4, "")], "id int, content string").coalesce(1)
    got = with_text_result(df.repartition(1), load, "n", "int")
    assert {r.id: r.n for r in got.collect()} == {1: 2, 2: None, 3: 2, 4: 0}


def test_own_segmenter(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, None)], "id int, content string")
    got = tokenize(df, lambda: lambda texts: [t.split() for t in texts])
    assert sorted(map(tuple, got.collect())) == [(1, 0, "a"), (1, 1, "b")]


def test_own_model_is_compared(spark, data_dir):
    own = lambda: lambda texts: ["positive" if len(t) > 5 else "neutral" for t in texts]
    got = Counter()
    for r in sentiment.compare_sentiment_models(spark, data_dir, own).collect():
        got[r.title_key, r.own] += r.n_comments
    assert got == Counter((r["title_key"], "positive" if len(r["content"]) > 5 else "neutral")
                          for r in brute.load(data_dir, "danmu") if r["content"])


@pytest.mark.parametrize("name", FOLDERS)
def test_word_scores_and_comparison_agree(spark, name):
    d = folder(name)
    shares = {r.title_key: r for r in sentiment.sentiment_lexicon_scores(spark, d).collect()}
    own, total = Counter(), Counter()
    for r in sentiment.compare_sentiment_models(spark, d).collect():
        own[r.title_key, r.own] += r.n_comments
        total[r.title_key] += r.n_comments
    assert set(shares) == {r["title_key"] for r in brute.load(d, "danmu")}
    for key, r in shares.items():
        assert r.n_scored == total[key]
        assert [r.positive, r.negative, r.neutral] == [
            own[key, label] / total[key] if total[key] else 0.0 for label in ("positive", "negative", "neutral")]


def test_a_scored_word_counts_only_as_the_longest_match(spark):
    from danmuflow.operators.text import word_scorer
    lexicon = spark.createDataFrame([("不喜欢吃",)], "word string")
    scores = spark.createDataFrame([("喜欢", 2), ("不喜欢", -2), ("好", None)], "word string, score int")
    score = word_scorer(lexicon, scores)()
    assert score(["喜欢喜欢", "不喜欢", "不喜欢吃", "好", ""]) == [4, -2, 0, 0, 0]


def words_by_hand(texts, lexicon, min_n, min_cohesion, min_freedom):
    n, before, after = Counter(), {}, {}
    for t in texts:
        for i in range(len(t)):
            for size in range(1, 5):
                w = t[i:i + size]
                if len(w) == size and regex.fullmatch(r"\p{Han}+", w):
                    n[w] += 1
                    before.setdefault(w, Counter())[t[i - 1] if i else ""] += 1
                    after.setdefault(w, Counter())[t[i + size:i + size + 1]] += 1
    total = sum(c for w, c in n.items() if len(w) == 1)
    entropy = lambda counts: -sum(c / sum(counts.values()) * math.log(c / sum(counts.values())) for c in counts.values())
    out = {}
    for w, c in n.items():
        if len(w) > 1 and c >= min_n and w not in lexicon:
            cohesion = min(total * c / (n[w[:i]] * n[w[i:]]) for i in range(1, len(w)))
            freedom = min(entropy(before[w]), entropy(after[w]))
            if cohesion >= min_cohesion and freedom >= min_freedom:
                out[w] = (c, round(cohesion, 9), round(freedom, 9))
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_new_words_match_plain_python(spark, name):
    d = folder(name)
    got = {r.word: (r.n, round(r.cohesion, 9), round(r.freedom, 9)) for r in text.discover_new_words(spark, d).collect()}
    texts = [r["content"] for r in brute.load(d, "danmu") if r["content"]]
    assert got == words_by_hand(texts, {r["word"] for r in brute.load(d, "lexicon")}, 5, 10, 1.0) and got


def test_no_comments_give_no_words(spark):
    empty = spark.createDataFrame([], "content string")
    assert discover_words(empty, spark.createDataFrame([], "word string")).count() == 0


@pytest.mark.parametrize("name", FOLDERS)
def test_a_large_lexicon_gives_the_same_tokens(spark, monkeypatch, name):
    comments, lexicon = tables.comments(spark, folder(name)), tables.lexicon(spark, folder(name))
    want = sorted(map(tuple, tokenize(comments, lexicon, keep=["episode"]).collect()))
    monkeypatch.setattr(text_ops, "SENT_WORDS", 0)
    monkeypatch.setattr(text_ops, "lexicon_segmenter", None)
    assert sorted(map(tuple, tokenize(comments, lexicon, keep=["episode"]).collect())) == want


def test_an_empty_lexicon_cuts_characters(spark):
    rows = spark.createDataFrame([(1, "星 ab"), (2, None), (3, "")], "id int, content string")
    assert [(r.id, r._t) for r in text_ops.cut_by_join(rows, spark.createDataFrame([], "word string")).collect()] == [(1, ["星", "ab"])]
