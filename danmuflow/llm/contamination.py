"""Test-set passages in training texts, found by winnowing.

Two texts that share ``window`` words in a row should be caught without comparing every
run of words. Of the hashes of all ``GRAM``-word runs, each stretch of ``window`` words
keeps only the smallest; equal stretches keep the same one, so every shared stretch shares
a fingerprint. Training and test fingerprints are joined, and each hit is extended word by
word: all stretches of ``window`` words around it are compared in full, so a chance match
of hashes never counts. A test item shorter than ``window`` words is one stretch by itself.

Before the join, training fingerprints pass a bitmap of the test fingerprints. It has a
fixed size, so what is sent to the executors does not grow with the test set.

Defined results: null, empty and wordless texts have no words and no hits; wordless items
occur nowhere; rows with a repeated id are judged one by one; an item without an id marks
words but is not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from danmuflow.llm.textbytes import Words, byte_chunks

GRAM = 5
BITMAP_BITS = 22

_PRINTS = pa.list_(pa.struct([("size", pa.int32()), ("print", pa.int64()), ("at", pa.int64()),
                              ("lead", pa.int32()), ("words", pa.list_(pa.string()))]))
_PRINTS_SQL = "array<struct<size:int, print:bigint, at:bigint, lead:int, words:array<string>>>"


def fingerprints(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs that some stretch of ``window`` words keeps."""
    gram = min(GRAM, window)
    at, hashes = words.grams(gram)
    width = window - gram + 1
    n = len(at) - width + 1
    if n <= 0:
        return at[:0], hashes[:0]
    best, where = hashes[:n].copy(), np.arange(n)
    for j in range(1, width):
        lower = hashes[j:j + n] < best
        best[lower] = hashes[j:j + n][lower]
        where[lower] = np.flatnonzero(lower) + j
    whole = at[width - 1:] - at[:n] == width - 1  # else the stretch runs into the next text
    kept = np.unique(where[whole])
    return at[kept], hashes[kept]


def _around(words: Words, row: int, at: int, value: int, window: int, gram: int) -> dict:
    """A fingerprint with all words of the stretches that hold it."""
    first = max(int(words.bounds[row]), at + gram - window)
    last = min(int(words.bounds[row + 1]), at + window)
    return {"size": window, "print": value, "at": at - int(words.bounds[row]), "lead": at - first,
            "words": words.texts(first, last)}


def _item_prints(window: int):
    """Fingerprints of test items; an item of fewer words is a single run of all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = []
            for _, data, offsets in byte_chunks(batch["text"]):
                words = Words(data, offsets)
                prints: list[list[dict]] = [[] for _ in words.counts]
                at, hashes = fingerprints(words, window)
                rows = np.searchsorted(words.bounds, at, "right") - 1
                for row, p, h in zip(rows.tolist(), at.tolist(), hashes.view(np.int64).tolist()):
                    prints[row].append(_around(words, row, p, h, window, min(GRAM, window)))
                for size in set(words.counts[(words.counts > 0) & (words.counts < window)].tolist()):
                    at, hashes = words.grams(size)
                    for row in np.flatnonzero(words.counts == size).tolist():
                        k = int(np.searchsorted(at, words.bounds[row]))
                        prints[row].append(_around(words, row, int(at[k]), int(hashes[k:k + 1].view(np.int64)[0]),
                                                   size, size))
                found += prints
            yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(found, _PRINTS)], ["item_id", "prints"])

    return run


def _bitmap(prints: DataFrame) -> np.ndarray:
    """One bit per value of the low bits of the test fingerprints."""
    slot = F.col("print").bitwiseAND((1 << BITMAP_BITS) - 1)
    rows = (prints.groupBy(F.shiftright(slot, 5).alias("k"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, int(print & 31))")).alias("bits")).collect())
    bits = np.zeros(1 << BITMAP_BITS, bool)
    for k, value in rows:
        bits[32 * k:32 * k + 32] = [(value >> j) & 1 for j in range(32)]
    return np.packbits(bits)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """For each row of ``docs``, its columns but ``text``, and ``n_words``, ``n_hit`` (words inside a
    passage of some item) and ``items`` (sorted ids, as strings, of the items whose passages occur).

    ``items`` needs ``item_id`` and ``text``. The texts are read once and not shuffled.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("text", "n_words", "n_hit", "items")]
    tests = (items.select(F.col("item_id").cast("string"), "text")
             .mapInArrow(_item_prints(window), f"item_id string, prints {_PRINTS_SQL}")
             .select("item_id", F.inline("prints")))
    sizes = sorted(r[0] for r in tests.select("size").distinct().collect())  # at most ``window`` numbers
    shared = spark.sparkContext.broadcast(_bitmap(tests))
    low = np.uint64((1 << BITMAP_BITS) - 1)

    def known(hashes: np.ndarray) -> np.ndarray:
        slot = (hashes & low).astype(np.int64)
        return (shared.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for _, data, offsets in byte_chunks(batch["text"]):
                words = Words(data, offsets)
                prints: list[list[dict]] = [[] for _ in words.counts]
                for size in sizes:
                    at, hashes = fingerprints(words, size) if size == window else words.grams(size)
                    hit = known(hashes)
                    at, hashes = at[hit], hashes[hit]
                    rows = np.searchsorted(words.bounds, at, "right") - 1
                    gram = min(GRAM, size) if size == window else size
                    for row, p, h in zip(rows.tolist(), at.tolist(), hashes.view(np.int64).tolist()):
                        prints[row].append(_around(words, row, p, h, size, gram))
                counts.append(words.counts)
                found += prints
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc"], pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                 pa.array(found, _PRINTS)], ["row", "doc", "n_words", "prints"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(F.lit(0).alias("_"), *columns).alias("doc"), "text")
    schema = T.StructType([*rows.schema.fields[:2], T.StructField("n_words", T.LongType())])
    hits = (rows.mapInArrow(scan, f"{schema.toDDL()}, prints {_PRINTS_SQL}")
            .select("row", "doc", "n_words", F.inline_outer("prints")))
    own = tests.select("size", "print", "item_id", F.col("lead").alias("item_lead"), F.col("words").alias("item_words"))
    # Texts without a candidate join on their own row number instead of one common null.
    met = hits.withColumn("print", F.coalesce("print", "row")).withColumn("size", F.coalesce("size", F.lit(0)))
    starts = F.expr("""
        transform(filter(sequence(0, least(lead, item_lead)), back ->
            size(slice(words, lead - back + 1, size)) = size
            and slice(words, lead - back + 1, size) = slice(item_words, item_lead - back + 1, size)),
          back -> at - back)""")
    covered = F.flatten(F.transform(starts, lambda s: F.sequence(s, s + F.col("size") - 1)))
    joined = met.join(own, ["size", "print"], "left").withColumn("covered", F.when(F.col("item_words").isNotNull(), covered))
    per_row = (joined.groupBy("row").agg(
        F.first("doc").alias("doc"), F.first("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_set("covered")))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.size("covered") > 0, F.col("item_id")))).alias("items")))
    return per_row.select(*[F.col("doc")[c].alias(c) for c in columns], "n_words", "n_hit", "items")
