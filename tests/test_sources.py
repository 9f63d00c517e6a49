"""Readers: CSV with quotes and line breaks, per-title tables in an embedded
database, and the declared-schema table reader."""

import uuid

import pytest
from danmuflow.schemas import COMMENTS
from danmuflow.sources.csvfiles import read_labeled_csv


def test_csv_quotes_newlines_and_order(spark, tmp_path):
    path = tmp_path / "labeled.csv"
    # Made-up labelled texts for the test, with commas, quotes and a line break.
    path.write_text('evaluation,label\n"好, 看","positive"\n"他说""好""\n第二行",negative \n,positive\n'
                    'plain,\n', encoding="utf-8")
    rows = [tuple(r) for r in read_labeled_csv(spark, str(path)).orderBy("line_no").collect()]
    assert rows == [(1, "好, 看", "positive"), (2, '他说"好"\n第二行', "negative "), (3, None, "positive"),
                    (4, "plain", None)]


def test_csv_missing_column_fails_early(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("text,label\nx,positive\n", encoding="utf-8")
    with pytest.raises(ValueError):
        read_labeled_csv(spark, str(path))
