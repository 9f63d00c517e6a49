"""A caller's own functions on texts, such as a segmenter or a model, run in batches on the executors.

A caller hands in a *loader*: a function without arguments that executors call once per task. It
loads whatever is needed, for example a model from a shared folder, and returns the function proper,
which turns a list of distinct texts into a list of as many results. A text that occurs often is
passed once per batch, and equal texts get equal results.

    def load():
        model = read_model("/shared/model")
        return lambda texts: model.predict(texts)

    with_text_result(comments, load, "label", "string")
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from danmuflow.functions.partitioning import spread

Load = Callable[[], Callable[[list[str]], Sequence]]


def with_text_result(df: DataFrame, load: Load, name: str, kind: str | T.DataType, text: str = "content") -> DataFrame:
    """``df`` with the caller's result for each text as column ``name`` of type ``kind``; null for null texts."""

    @F.pandas_udf(kind)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        apply = load()
        for texts in batches:
            codes, distinct = pd.factorize(texts)
            results = list(apply(list(distinct))) if len(distinct) else []
            if len(results) != len(distinct):
                raise ValueError(f"the function for {name} gave {len(results)} results for {len(distinct)} texts")
            yield pd.Series([*results, None], dtype=object).take(codes)  # the code of a null is -1

    return spread(df).withColumn(name, run(F.col(text)))
