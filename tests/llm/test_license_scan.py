"""Licence notices and names against a plain search of every block."""

import math
import os
import random
import re
from collections import Counter

import pytest

from danmuflow.llm.license_scan import NOTICES, PHRASES, find_licences
from danmuflow.llm.queries import document_licences

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, notices, phrases, threshold):
    said, out = words(text), []
    for phrase, label in phrases.items():
        w = words(phrase)
        out += [(label, True, i, i + len(w), 1.0) for i in range(len(said)) if said[i:i + len(w)] == w]
    for label, notice in notices.items():
        w = words(notice)
        step = 1 << (len(w) - 1).bit_length()
        for i in range(0, len(said), step):
            block = said[i:i + 2 * step]
            shared = len(set(block) & set(w))
            if shared >= math.ceil(threshold * len(set(w)) - 1e-9):
                out.append((label, False, i, i + len(block), shared / len(set(w))))
    return Counter(out)


def found(df):
    return {r.doc_id: (r.n_words, Counter(map(tuple, r.licences))) for r in df.collect()}


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_made_up_texts_match_a_plain_search(spark, threshold):
    rng = random.Random(3)
    notices = {"short": "a b c", "long": "a b b c d e f g h i", "other": "x y z a k l m", "one": "q"}
    phrases = {"a b": "ab", "b b c": "bbc", "é": "e", "c a b a": "caba"}
    letters = "abcdefghiklmnopxyzqé"
    texts = [" ".join(rng.choice(letters[:rng.choice([4, 12, 20])]) for _ in range(rng.choice([0, 1, 3, 9, 60, 400]))) for _ in range(150)]
    texts += [None, "", " ,;", "A B!b-C", "a" * 50_000, "a b " * 30_000, texts[0], texts[0]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    got = found(find_licences(df, notices, phrases, threshold))
    assert got == {i: (len(words(t)), by_hand(t, notices, phrases, threshold)) for i, t in enumerate(texts)}


def test_notices_with_changed_words_are_found(spark):
    notice = NOTICES["bsd-notice"].replace("source", "text").replace("met", "kept")
    # Made-up texts: a changed notice, a sentence about something else, a licence name across a line break.
    df = spark.createDataFrame([(1, "x " * 40 + notice + " y" * 40), (2, "Redistribution of land was permitted."), (3, "the MIT\nLicense")],
                               "doc_id int, text string")
    assert {i: {x[0] for x in places} for i, (_, places) in found(find_licences(df)).items()} == {1: {"bsd-notice"}, 2: set(), 3: {"mit"}}


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([(None, "cc by", 7)], "doc_id int, text string, n_words int")
    row = find_licences(df).first()
    assert (row.doc_id, row.n_words, row.licences[0].label) == (None, 2, "cc-by")
    assert find_licences(df.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_job_on_tables(spark, name):
    d = os.path.join(os.environ["TEST_DATA_DIR"], name)
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{d}/documents.parquet").collect()]
    want = []
    for i, text in texts:
        places = by_hand(text, NOTICES, PHRASES, 0.8)
        named = sorted((x[2], x[0]) for x in places.elements() if x[1])
        want.append((i, len(words(text)), len(named), named[0][0] if named else None, named[-1][0] if named else None,
                     ",".join(sorted({x[1] for x in named})), ",".join(sorted({x[0] for x in places})),
                     max((x[4] for x in places), default=0.0)))
    got = [tuple(r) for r in document_licences(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(r[5] for r in got)
