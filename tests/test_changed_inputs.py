"""Changed inputs are seen within one session, and pages and titles keep their letters."""

from danmuflow.operators.catalog import search_titles_like
from danmuflow.operators.pages import extract_script
from danmuflow.operators.text import tokenize


def test_a_changed_lexicon_is_used(spark, tmp_path):
    comments = spark.createDataFrame([(1, "星河回响")], "id bigint, content string")
    path = str(tmp_path / "lexicon")
    for words, expected in ((["星河"], ["星河", "回", "响"]), (["回响"], ["星", "河", "回响"])):
        spark.createDataFrame([(w,) for w in words], "word string").write.mode("overwrite").parquet(path)
        got = tokenize(comments, spark.read.parquet(path)).orderBy("pos").collect()
        assert [r.token for r in got] == expected


def test_script_edges_and_quoted_attributes(spark):
    html = "<script>a</script>" * 12 + '<SCRIPT data-x="1>2">　  x y　</script>' + "<script></script>"
    row = extract_script(spark.createDataFrame([(1, html)], "page_id bigint, html string")).first()
    assert (row.n_scripts, row.script) == (14, "x y")


def test_like_search_ignores_the_form_of_sigma(spark):
    titles = spark.createDataFrame([(1, "ΣΑΣ", "t"), (2, "50%", "t"), (3, "5x0", "t")], "id int, title string, type string")
    assert [r.id for r in search_titles_like(titles, "σασ").collect()] == [1]
    assert sorted(r.id for r in search_titles_like(titles, "5_").collect()) == [2, 3]
