"""Tokenizing and word counts against a naive scan in plain Python."""

import os
import unicodedata
from collections import Counter

import pytest

from danmuflow.functions.segmenter import WHITE_SPACE, build_index, segment
from danmuflow.operators import text as ops
from danmuflow.plans import text as J
from tests import brute


def naive_tokens(text, words):
    """Tries every length from the longest word down at each position."""
    longest = max(len(w) for w in words)
    out, i = [], 0
    while i < len(text):
        if text[i] in WHITE_SPACE:
            i += 1
            continue
        for n in range(longest, 0, -1):
            piece = text[i:i + n]
            if len(piece) == n and piece in words and not any(c in WHITE_SPACE for c in piece):
                out.append(piece)
                i += n
                break
        else:
            if text[i].isascii() and text[i].isalnum():
                j = i
                while j < len(text) and text[j].isascii() and text[j].isalnum():
                    j += 1
                out.append(text[i:j])
                i = j
            else:
                out.append(text[i])
                i += 1
    return out


def test_segment_rules():
    index = build_index(["好看", "好", "看好看", "a b"])
    # Made-up comment texts for the test.
    assert segment("好看好看", index) == ["好看", "好看"]
    assert segment("看好看!", index) == ["看好看", "!"]
    assert segment("Nice ｎｉｃｅ nice2u", index) == ["Nice", "ｎ", "ｉ", "ｃ", "ｅ", "nice2u"]
    assert segment("a b　😀️", index) == ["a", "b", "😀", "️"]
    assert segment("", index) == [] and segment("  \t", index) == []


@pytest.mark.parametrize("folder", ["odd"])
def test_tokenize_matches_naive_scan(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    words = {r["word"] for r in brute.load(d, "lexicon")}
    rows = brute.load(d, "danmu")
    expected = {(r["id"], i, t) for r in rows for i, t in enumerate(naive_tokens(r["content"], words))}
    got = {(r.id, r.pos, r.token) for r in J.tokenize(spark, d).collect()}
    assert got == expected


def starts_word(t):
    c = t[0]
    return c == "_" or unicodedata.category(c)[0] in "LN"


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_counts_and_top_words(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lex = brute.load(d, "lexicon")
    words = {r["word"] for r in lex}
    stop = {r["word"] for r in lex if r["stop"]}
    per_title, kept = Counter(), Counter()
    for r in brute.load(d, "danmu"):
        for t in naive_tokens(r["content"], words):
            if len(t) >= 2:
                per_title[(r["title_key"], t)] += 1
                if t not in stop and starts_word(t):
                    kept[(r["title_key"], t)] += 1
    got = {(r.title_key, r.word): r.n for r in J.word_frequencies(spark, d).collect()}
    assert got == dict(kept)
    top = {(r.title_key, r.rank): (r.word, r.n) for r in J.top_words(spark, d).collect()}
    exp = {}
    for key in {k for k, _ in per_title}:
        ranked = sorted(((w, n) for (k, w), n in per_title.items() if k == key), key=lambda x: (-x[1], x[0]))
        for i, (w, n) in enumerate(ranked[:100]):
            exp[(key, i + 1)] = (w, n)
    assert top == exp
    approx = {(r.title_key, r.rank): (r.word, r.n) for r in J.approx_top_words(spark, d).collect()}
    assert approx == exp


def test_filter_tokens_made_rows(spark):
    lex = spark.createDataFrame([("的", 1, "u", True), ("好看", 2, "v", False)],
                                "word string, freq long, tag string, stop boolean")
    toks = spark.createDataFrame([(1, i, t) for i, t in enumerate(["哈哈", "好看", "!a", "a!", "的", "８"])],
                                 "id long, pos int, token string")
    assert [r.token for r in ops.filter_tokens(toks, lex).orderBy("pos").collect()] == ["哈哈", "好看", "a!", "８"]


def test_approx_top_words_of_a_large_flat_vocabulary(spark):
    flat = spark.range(600_000).selectExpr("'t' AS title_key", "concat('w', id % 60000) AS token")
    often = spark.range(1_200).selectExpr("'t' AS title_key", "concat('often', id % 100) AS token")
    got = ops.approx_top_words(often.union(flat), ["title_key"], 100).collect()
    assert {(r.word, r.n) for r in got} == {(f"often{i}", 12) for i in range(100)}


def test_approx_bounds(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = brute.load(d, "danmu")
    groups = {}
    for r in rows:
        groups.setdefault((r["title_key"], r["episode"]), []).append(r)
    got = {(r.title_key, r.episode): r for r in J.approx_distinct_texts(spark, d).collect()}
    q = {(r.title_key, r.episode): r for r in J.approx_playback_quantiles(spark, d).collect()}
    import math
    for k, rs in groups.items():
        exact = len({r["content"] for r in rs})
        assert got[k].n_rows == len(rs)
        assert abs(got[k].n_texts - exact) <= 0.1 * exact
        offs = sorted(r["time_offset"] for r in rs)
        n = len(offs)
        for qv, val in [(0.5, q[k].p50), (0.9, q[k].p90)]:
            pos = max(1, math.ceil(qv * n))
            positions = [i + 1 for i, v in enumerate(offs) if v == val]
            assert positions and min(abs(p - pos) for p in positions) <= max(0.01 * n, 1)


ALPHABET = "好看好家伙哈a Ab1　\t😀️!"


@pytest.mark.parametrize("seed", range(3))
def test_segmenter_matches_naive_scan_on_random_texts(seed):
    import random
    rng = random.Random(seed)
    words = {"好看", "好", "家伙", "好家伙", "哈哈", "a b", "Ab", "😀"}
    index = build_index(words)
    for _ in range(500):
        text = "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 20)))
        assert segment(text, index) == naive_tokens(text, words)


def test_title_key_rule_on_random_titles(spark):
    import random
    rng = random.Random(11)
    pool = "星河 回响第2季!：·-_ＡbＣ٣½😀　 é"
    titles = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(titles)), "id long, title string")
    from danmuflow.operators.catalog import title_keys
    got = {r.id: r.title_key for r in title_keys(df).collect()}
    assert got == {i: brute.title_key(t) for i, t in enumerate(titles)}
