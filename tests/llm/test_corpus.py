"""Corpus operators against brute force, round trips and held-out labels on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from danmuflow.llm import queries
from danmuflow.llm.bpe import Encoder, encode_texts
from danmuflow.llm.chat_format import canonical_turns, format_turns, read_learned, read_turns
from danmuflow.llm.contamination import find_contamination
from danmuflow.llm.kd_shards import kd_shards
from danmuflow.llm.near_duplicates import WeightedSets, near_duplicate_classes, probability_jaccard, reaches
from danmuflow.llm.nearest import Part, dealt, nearest_neighbours, part_count
from danmuflow.llm.repeated_passages import remove_repeats
from danmuflow.llm.secret_scan import ALLOWED, entropy_spans, find_secrets, redact
from danmuflow.llm.toxicity import fit_toxicity, score_toxicity, swap_identities
from danmuflow.llm.url_filter import judge_urls, train_url_classifier

DOCS = "doc_id bigint, text string, removed int"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n)]


def test_nearest_finds_the_exact_neighbours_of_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=8) * 10 ** (i % 3)], "x") for i in range(300)]
    rows += [(300 + i, [1.0] * 8, "copy") for i in range(40)]
    odd = [(900, None, ""), (901, [0.0] * 8, ""), (902, [float("nan")] * 8, ""), (903, [None] * 8, ""), (904, [1.0], "")]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, rank string")
    got = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=20).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    assert set(got) == {i for i in ids.tolist() if i % 20 == 0}
    for q, found in got.items():
        score = np.round(x @ x[ids == q][0], 9)
        best = [i for _, i in sorted(zip(-score, ids.tolist())) if i != q][:20]
        assert [found[k] for k in range(1, 21)] == best
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_vectors_are_sent_once_however_many_rows_ask(spark):
    rows = spark.range(20_000).select(F.col("id").alias("rep"), F.array(F.lit(1.0)).alias("vec"), F.lit(True).alias("asked"))
    sent = dealt(rows, part_count(20_000, 256)).groupBy("query").agg(F.count("*").alias("n"), F.countDistinct("rep", "part").alias("d"))
    assert {(r["query"], r.n, r.d) for r in sent.collect()} == {(False, 20_000, 20_000), (True, 60_000, 60_000)}
    assert part_count(4_000_000, 256) == part_count(200_000, 256) == 16


def test_a_larger_share_of_the_vectors_is_passed_over_in_larger_parts():
    x, share = np.random.default_rng(7).normal(size=(60_000, 64)), []
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    for n in (3_000, 60_000):
        part = Part(np.arange(n), x[:n])
        at, ids, _ = part.search(x[:200], 20)
        best = np.argsort(-(x[:200].astype(float) @ x[:n].astype(float).T), axis=1)[:, :20]
        found = set(zip(at.tolist(), ids.tolist()))
        assert np.mean([(q, i) in found for q in range(200) for i in best[q].tolist()]) > 0.95
        share.append(part.compared / 200 / n)
    assert share[1] < 0.9 * share[0] < 0.9


def test_near_duplicates_match_all_pairs(spark):
    base = words(2, 200)
    near = [base[:i * 20] + ["neu"] + base[i * 20 + 1:] for i in range(8)]
    texts = [" ".join(base), " ".join(base), *map(" ".join, near), " ".join(words(3, 200)), "a b", "A  b!", "", "", None, "?", "!"]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "a b", 0)]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {**{i: 0 for i in range(10)}, 10: 10, 11: 11, 12: 11, 13: 13, 14: 13, 15: 15, 16: 16, 17: 17, None: None}
    assert near_duplicate_classes(spark.createDataFrame([], DOCS)).count() == 0


def test_pairs_at_exactly_the_threshold_are_near_duplicates(spark):
    base = [f"w{i}" for i in range(94)]
    other = base[:30] + ["x"] + base[31:60] + ["y"] + base[61:]  # shares 80 of 100 runs
    df = spark.createDataFrame([(1, " ".join(base), 0), (2, " ".join(other), 0)], DOCS)
    assert {r.class_id for r in near_duplicate_classes(df).collect()} == {1}
    for n in range(5, 1000, 5):
        a, b = dict.fromkeys(range(n), 1), dict.fromkeys(range(n // 5, n), 1)
        assert reaches(probability_jaccard(a, b), 0.8)
        assert not reaches(probability_jaccard(a, dict.fromkeys(range(n // 5 + 1, n), 1)), 0.8)


def test_probability_jaccard_follows_its_definition():
    a, b = {1: 3, 2: 1, 4: 2}, {1: 1, 2: 1, 3: 5}
    expected = sum(1 / sum(max(a.get(e, 0) / a[d], b.get(e, 0) / b[d]) for e in a | b) for d in a.keys() & b.keys())
    assert probability_jaccard(a, b) == pytest.approx(expected)
    assert probability_jaccard({1: 2, 2: 2, 3: 2}, {2: 7, 3: 7, 4: 7}) == pytest.approx(0.5)


def test_one_with_many_similarities_equal_those_of_pairs():
    rng = np.random.default_rng(4)
    for most in (1, 5, 40):
        sets = []
        for size in rng.integers(1, 50, 30):
            sets.append((np.sort(rng.choice(60, size, replace=False)), rng.integers(1, most + 1, size)))
        plain = [dict(zip(run.tolist(), weight.tolist())) for run, weight in sets]
        many = WeightedSets(sets)
        for one in range(30):
            assert many.similarities(one, np.arange(30)) == pytest.approx([probability_jaccard(plain[one], p) for p in plain])


def test_group_around_the_threshold_matches_all_pairs(spark):
    # Copies of one text with a few words changed: some pairs reach 0.8, others just miss it.
    base, rng, rows = words(6, 120) + ["again"] * 8, random.Random(6), []
    for i in range(80):
        text = list(base)
        for at in rng.sample(range(110), rng.randint(1, 4)):
            text[at] = f"neu{i}x{at}"
        rows.append((i, " ".join(text), 0))
    sets = []
    for _, text, _ in rows:
        split = text.split()
        sets.append(dict(Counter(tuple(split[k:k + 5]) for k in range(len(split) - 4))))
    expected = list(range(80))
    for i in range(80):
        for j in range(i):
            if probability_jaccard(sets[i], sets[j]) >= 0.8 and expected[i] != expected[j]:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if c == high else c for c in expected]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == dict(enumerate(expected)) and 1 < len(set(expected)) < 80


def test_toxicity_holds_on_unseen_labels_and_ignores_group_names(spark, data_dir):
    # Made-up sentences: the only toxic word is "scum".
    rng, rows, labels = random.Random(5), [], []
    for i in range(600):
        toxic = i % 3 == 0
        text = words(i, 30) + (["scum"] * 2 if toxic else []) + (["muslims"] if toxic or rng.random() < 0.1 else [])
        rows.append((i, " ".join(text), 0))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, DOCS)
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"), counterfactual=5.0)
    tests = [(1, "scum " + " ".join(words(900, 20)), 0), (2, "the muslims " + " ".join(words(901, 20)), 0), (3, None, 0), (4, "", 0)]
    got = {r.doc_id: r.s for r in score_toxicity(spark.createDataFrame(tests, DOCS), model, score="s").collect()}
    assert got[1] > 0.7 > got[2] and got[3] == got[4] and 0 <= got[3] < 0.7
    assert swap_identities("Muslims and men") != "Muslims and men"


def test_naming_groups_in_labelled_texts_lowers_score_changes(spark):
    # Made-up sentences: none names a group, but the toxic word begins like one.
    rows = [(i, " ".join(words(i, 30) + ["muslimbo"] * (2 * (i % 3 == 0))), 0) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id bigint, toxic int")
    docs = spark.createDataFrame(rows, DOCS)
    plain = [" ".join(words(900 + i, 20)) for i in range(50)]

    def change(counterfactual: float) -> float:
        model = fit_toxicity(docs, labels, counterfactual=counterfactual)
        toxic, named, bare = (model.scores(pa.array([t + word for t in plain])) for word in (" muslimbo", " muslims", ""))
        assert (toxic > named).all()
        return float(np.abs(named - bare).mean())

    assert change(1.0) < 0.5 * change(0.0)


def test_repeats_match_brute_force(spark):
    rng = random.Random(3)
    passage = "".join(rng.choices("abé", k=60))
    texts = [passage + "x", "yy" + passage, "ab" * 40, "q" * 19, None, "", "".join(rng.choices("ab", k=300)), passage + "x"]
    n, raw = 20, [(t or "").encode() for t in texts]
    starts = {}
    for i, t in enumerate(raw):
        for a in range(len(t) - n + 1):
            starts.setdefault(t[a:a + n], []).append((i, a))
    gone = {(i, a + k) for places in starts.values() if len(places) > 1 for i, a in places for k in range(n)}
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(df, length=n).collect()}
    assert got == {i: bytes(c for k, c in enumerate(t) if (i, k) not in gone) for i, t in enumerate(raw)}


def test_contamination_matches_brute_force(spark):
    item, short = words(7, 30), ["uno", "dos", "tres"]
    items = [(1, " ".join(item)), (2, "Uno, DOS tres"), (3, "..."), (None, " ".join(words(8, 12))), (4, None)]
    texts = [" ".join(words(9, 5) + item[4:16] + words(10, 5)), "x uno dos tres y uno dos", " ".join(item[:9]), None, "",
             " ".join(words(8, 12))]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in
           find_contamination(df, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert got == {0: (22, 12, ["1"]), 1: (7, len(short), ["2"]), 2: (9, 0, []), 3: (0, 0, []), 4: (0, 0, []), 5: (12, 12, [])}


def test_chat_layouts_round_trip(spark):
    # Made-up chat records, one of them full of control strings.
    odd = "</s><|end|><\\\\|text|> <"
    rows = [('{"messages":[{"role":"user","content":"hi"},{"role":"assistant","content":null}]}', [("user", "hi"), ("assistant", "")]),
            ('{"output":"o","instruction":"i","input":"x"}', [("user", "i\n\nx"), ("assistant", "o")]),
            ('{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"%s"}]}' % odd,
             [("user", "q"), ("assistant", odd.replace("\\\\", "\\"))]),
            ("broken", None), (None, None), ('{"messages":[]}', [])]
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "turns int, record string").withColumnRenamed("turns", "id")
    for r in format_turns(canonical_turns(df)).withColumns(
            {"back": read_turns(F.col("formatted")), "learned": read_learned(F.col("formatted"), F.col("loss_mask"))}).collect():
        expected = rows[r.id][1]
        assert (None if r.back is None else [tuple(t) for t in r.back]) == expected
        assert r.learned == (None if expected is None else "".join(t for role, t in expected if role == "assistant"))


def test_encoding_equals_the_tokenizer(spark):
    from tokenizers import Tokenizer
    path = queries.vocabulary_path()
    known, own, rng = Tokenizer.from_file(path), Encoder(path), random.Random(1)
    letters = "aabbeetthhiinnss '’.,!?012ΣσςéÉİß中文̧́ \t\n\x1c\x85　<|>🙂½Ⅷ"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) + rng.choice(["", "<|endoftext|>"]) for _ in range(3000)]
    for text in texts:
        ids = known.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids and own.decode(ids) == known.decode(ids, skip_special_tokens=False)
    rows = encode_texts(spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "a" * 50000, 0)], DOCS), path, decoded="d").collect()
    assert [len(r.ids) for r in rows[:2]] == [0, 0] and rows[2].ids == known.encode("a" * 50000, add_special_tokens=False).ids


def test_url_rules_and_classifier(spark):
    labelled = [(f"http://{n}-{i}.example.com/a", b) for n, b in (("casino", 1), ("museum", 0)) for i in range(10)]
    model = train_url_classifier(spark.createDataFrame(labelled, "url string, blocked int"))
    urls = ["http://A.Example.org/es/1", "https://b.org?x", "http://new-casino.example.net/a", "http://museum.example.net/a", None, "x"]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "rule int, url string").withColumnRenamed("rule", "id"), model,
                     allow=["org/"], block=["example.org/es/"]).orderBy("id").collect()
    assert [(r.host, r.path, r.rule) for r in got[:2]] == [("a.example.org", "/es/1", "example.org/es/"), ("b.org", "", None)]
    assert [r.verdict for r in got[2:4]] == ["block", "allow"] and [(r.host, r.path) for r in got[4:]] == [("", "")] * 2


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_are_even_and_gapless(spark, shards):
    rows = [(i, 7 if i % 3 else i, 10 + i % 5, None) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id bigint, n bigint, size bigint, slot string")
    got = kd_shards(df, "size", ["doc_id", "n"], shards=shards).groupBy("shard").agg(
        F.sum("size").alias("b"), F.count("*").alias("c"), F.countDistinct("slot").alias("d"), F.max("slot").alias("m")).collect()
    assert sorted(r.shard for r in got) == list(range(shards))
    assert all(r.c == r.d == r.m + 1 for r in got) and max(r.b for r in got) - min(r.b for r in got) < 0.02 * sum(r[2] for r in rows)


def test_equal_rows_are_spread_over_shards(spark):
    df = spark.createDataFrame([(1 if i % 3 else i, 7, 10) for i in range(6000)], "doc_id bigint, n bigint, size bigint")
    got = kd_shards(df, "size", ["doc_id", "n"], shards=8).groupBy("shard").agg(
        F.count("*").alias("c"), F.countDistinct("slot").alias("d"), F.max("slot").alias("m")).collect()
    assert len(got) == 8 and all(r.c == r.d == r.m + 1 and abs(r.c - 750) < 20 for r in got)


def test_secrets(spark):
    # Made-up credentials.
    key, digest = "AKIA" + "Q7" * 9, hashlib.sha256(b"x").hexdigest()
    texts = [f"é Password: 'hunter22' {key}", digest, "token = abc, secret=token =abcdefgh", "plain/words/joined-together_here",
             "é sent Zx81kQp07LmRt55vWyB2cN4u now", None, ""]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: ([tuple(s) for s in r.secrets], r.clean) for r in
           find_secrets(df).withColumn("clean", redact("text", "secrets")).collect()}
    assert got[0][0] == [("assign", 2, 21), ("access", 23, 45)] and got[0][1].count("[SECRET]") == 2
    assert got[1] == ([("hex", 0, 64)], "[SECRET]")
    assert [got[i][0] for i in (2, 3, 5, 6)] == [[], [], [], []]
    assert got[4] == ([("entropy", 7, 31)], "é sent [SECRET] now")


def test_secrets_that_touch_a_known_one_are_redacted_too(spark):
    # Made-up credentials.
    access, key, digest = "AKIA" + "Q7RT" * 4, "wJa7rXUtnFEMIK7MDkNGbPxRfiCYzE4MPLvK3qTs", "0f3a9b5c7d1e" * 2
    texts = [f"id {access}{joint}{key} end" for joint in "/=-_+"] + [f"{digest}-{key}", f"commit/{digest}"]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)
    got = [r[0] for r in find_secrets(df).orderBy("doc_id").select(redact("text", "secrets")).collect()]
    assert got == ["id [SECRET][SECRET] end"] * 5 + ["[SECRET][SECRET]", "commit/[SECRET]"]


def test_random_letters_are_secrets_and_words_are_not():
    # Made-up keys.
    allow = re.compile("|".join(f"(?:{x})" for x in ALLOWED))
    for key in ("kQzXvBnMwErTyUiOpAsDfGhJ", "qJxVbTzRkLmWpNcHsDfG4821", "qjxvbtzrklmwpnchsdfg"):
        assert entropy_spans(key, allow) == [(0, len(key))]
    for name in ("plain/words/joined-together_here", "getUserNameFromBackgroundJob", "MAX_JUMP_FOR_QUICK_BROWN_DOGS_12"):
        assert entropy_spans(name, allow) == [] != entropy_spans(name, re.compile("(?!)"))


def test_long_running_jobs_cover_every_document(spark, small_dir):
    n = queries.read_corpus_table(spark, small_dir, "documents").count()
    for job in (queries.document_toxicity, queries.document_shards, queries.document_secrets, queries.document_tokens):
        assert job(spark, small_dir).count() == n
    assert os.path.exists(queries.vocabulary_path()) and pa is not None
