"""The corpus pipeline's stages on made-up rows with odd ids."""

from collections import Counter

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(name: str) -> str:
    return " ".join(f"{name}{i}" for i in range(40))


def left(stage, spark, rows, data_dir="") -> Counter:
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCS)
    return Counter((r.doc_id, r.text) for r in stage(spark, docs, data_dir).collect())


def test_one_row_of_every_class_stays_whatever_the_ids(spark):
    a, b, c, d, e = map(sentence, "abcde")
    rows = [(5, a), (3, a), (3, b), (7, c), (7, c), (None, d), (None, d), (None, e), (9, e), (None, None), (None, None)]
    assert left(corpus_pipeline.drop_near_duplicates, spark, rows) == Counter(
        [(3, a), (3, b), (7, c), (None, d), (9, e), (None, None), (None, None)])


def test_only_rows_with_benchmark_passages_go_whatever_the_ids(spark, tmp_path):
    a, b = sentence("a"), sentence("b")
    spark.createDataFrame([(1, a)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, a), (1, b), (None, a), (None, b), (2, None)]
    assert left(corpus_pipeline.drop_contaminated, spark, rows, str(tmp_path)) == Counter([(1, b), (None, b), (2, None)])
