"""Memory and time stay within bounds on inputs that are hard for them."""

import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from danmuflow.llm import bpe, repeated_passages
from danmuflow.llm.kd_shards import kd_shards
from danmuflow.llm.near_duplicates import _sign
from danmuflow.llm.secret_scan import find_secrets


def test_many_short_texts_are_signed_in_little_memory():
    texts = [f"one two three four five six w{i}" for i in range(10_000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    tracemalloc.start()
    signed = sum(part.num_rows for part in _sign(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert signed == len(texts) and peak < 150e6


def test_a_thousand_shards(spark):
    rows = spark.range(60_000).select("id", (F.col("id") * 7919 % 10_007).alias("x"), (F.crc32(F.col("id").cast("string")) % 100 + 1).alias("size"))
    placed = kd_shards(rows, "size", ["id", "x"], shards=1000).groupBy("shard").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    assert sorted(r.shard for r in placed) == list(range(1000))
    assert all(r.n == r.slots == r.last + 1 for r in placed)
    sizes = np.array([r.bytes for r in placed])
    assert sizes.max() < 1.25 * sizes.mean()


def test_time_for_secrets_grows_with_the_length_of_a_text(spark):
    # A made-up key of 32 hexadecimal digits in every line of a text beyond ASCII.
    line = "é la clé 0123456789abcdef0123456789abcdef fin\n"
    seconds = []
    for times in (4_000, 40_000):
        df = spark.createDataFrame([(line * times,)], "text string")
        start = time.perf_counter()
        spans = find_secrets(df).select(F.size("secrets"), F.col("secrets")[times - 1]["start"]).first()
        seconds.append(time.perf_counter() - start)
        assert tuple(spans) == (times, len(line) * (times - 1) + 9)
    assert seconds[1] < 40 * seconds[0] + 5


def test_texts_are_cut_in_small_groups():
    batch = pa.RecordBatch.from_pydict({
        "doc": pa.array([{"_": 0}] * 1000), "text": ["abc" * 200] * 1000,
        "found": pa.array([[{"start": 0, "n": 1}]] * 1000, pa.list_(pa.struct([("start", pa.int32()), ("n", pa.int32())])))})
    parts = list(repeated_passages._cut(400)([batch]))
    assert sum(p.num_rows for p in parts) == 1000 and max(p.num_rows for p in parts) <= 256
    assert {len(x) for p in parts for x in p["kept"].to_pylist()} == {200}


def test_an_encoder_is_small():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tracemalloc.start()
    try:
        encoder = bpe.Encoder(path)
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert encoder.encode("hello") and held < 40e6


def test_runs_of_suffixes_are_sent_once_a_pass(spark, monkeypatch):
    plans, store = [], repeated_passages.stored

    def stored(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(repeated_passages, "stored", stored)
    # Made-up texts: a passage that both hold, between other letters.
    passage = "".join(random.Random(5).choices("abcdefgh ", k=60))
    texts = spark.createDataFrame([("x" + passage + "yz",), ("uvw" + passage,)], "text string")
    assert [bytes(r.kept) for r in repeated_passages.remove_repeats(texts, 20).orderBy("kept").collect()] == [b"uvw", b"xyz"]
    assert len(re.findall(r"Join Inner, \(+key#", "".join(plans))) == 2  # one for each pass that splits runs


def test_single_suffixes_are_taken_out_of_their_run():
    found = [{"start": 10, "n": 5}, {"start": 30, "n": 1}, *[{"start": at, "n": 0} for at in (14, 11, 30)]]
    assert list(repeated_passages._repeated(found, 4)) == [(10, 14), (12, 17)]
