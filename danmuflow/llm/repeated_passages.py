"""Removal of passages that occur more than once, by a depth-limited radix sort of suffixes.

Every suffix of every text is compared through its first ``length`` bytes only; suffixes
that are still equal then begin a repeated passage. The sort takes its digits from the most
significant one down and drops every suffix that is alone with its digits so far:

1. the smallest hashed ``GRAM``-byte string among the suffix's first ``length`` bytes, and
   how far from the start it lies (equal suffixes agree on both);
2. the bytes that all suffixes of a block of ``BLOCK`` neighbouring distances share;
3. all ``length`` bytes.

Neighbouring suffixes with one first digit form a run and are sorted together: a run that
equals all others of its group, end to end, needs no further pass. So only the ends of
repeated passages ever reach the last digit. Groups are counted, never gathered.

Positions count UTF-8 bytes. Defined results: a null text is empty; texts shorter than
``length`` lose nothing; a passage repeated inside one text counts; each copy of a text,
also under a repeated id, loses all its repeated bytes; a very long text is one unit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from danmuflow.llm.storage import flag_members, stored
from danmuflow.llm.textbytes import RollingHash, byte_chunks, mix

GRAM, BLOCK, CUT_ROWS = 200, 32, 256
_LOW = np.uint64((1 << 28) - 1)  # position bits below the hash bits while looking for a minimum
_RUN = "h1 bigint, h2 bigint, key bigint, content bigint, start int, n int, back int"
_FIELDS = ["h1", "h2", "key", "content", "start", "n", "back"]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row, from running minima of fixed blocks."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def _joined(hashes: RollingHash, starts: np.ndarray, ends: np.ndarray, back: np.ndarray, length: int) -> np.ndarray:
    """One hash of a run's whole content and of where its suffixes lie in it."""
    return mix(hashes.spans(starts, ends + length) + mix((back << 32 | ends - starts).astype(np.uint64)))


def _batch(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    wide = lambda x: pa.array(x.view(np.int64) if x.dtype == np.uint64 else x)
    return pa.RecordBatch.from_arrays(
        [wide(c) if name in ("h1", "h2", "key", "content") else pa.array(c.astype(np.int32))
         for c, name in zip(columns, names)], names)


def _first_digit(length: int):
    gram = min(GRAM, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h1, h2 = batch["h1"].to_numpy(), batch["h2"].to_numpy()
            for first, data, offsets in byte_chunks(batch["text"]):
                if len(data) < length:
                    continue
                hashes = RollingHash(data)
                at = np.arange(len(data) - gram + 1)
                grams = hashes.spans(at, at + gram)
                least = _sliding_min(grams & ~_LOW | at.astype(np.uint64), length - gram + 1)
                where = (least & _LOW).astype(np.int64)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(where)]
                whole = at[:len(where)] + length <= offsets[1:][row]
                joins = whole[1:] & whole[:-1] & (where[1:] == where[:-1]) & (row[1:] == row[:-1])
                starts = np.flatnonzero(whole & ~np.concatenate([[False], joins]))
                ends = np.flatnonzero(whole & ~np.concatenate([joins, [False]]))
                row, back = row[starts], where[starts] - starts
                yield _batch([h1[first + row], h2[first + row], grams[where[starts]],
                              _joined(hashes, starts, ends, back, length), starts - offsets[row],
                              ends - starts + 1, back], _FIELDS)

    return run


def _positions(batch: pa.RecordBatch, first: int, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """For the runs listed with a chunk's texts: each suffix's row, place in the chunk, distance and key."""
    lists = batch["runs"].slice(first, len(offsets) - 1)
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    start, n, back, key = (lists.flatten().field(k).to_numpy() for k in range(4))
    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(row, n), np.repeat(offsets[row] + start, n) + step, np.repeat(back, n) - step, np.repeat(key, n)


def _second_digit(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h1, h2 = batch["h1"].to_numpy(), batch["h2"].to_numpy()
            for first, data, offsets in byte_chunks(batch["text"]):
                row, at, back, key = _positions(batch, first, offsets)
                hashes, block = RollingHash(data), back // BLOCK
                # One run and block: in periodic text the next run may have the same key, but a new distance.
                joins = ((at[1:] == at[:-1] + 1) & (back[1:] == back[:-1] - 1) & (row[1:] == row[:-1])
                         & (key[1:] == key[:-1]) & (block[1:] == block[:-1]))
                cut = np.flatnonzero(np.concatenate([[True], ~joins])[:len(at)])
                n = np.diff(cut, append=len(at))
                row, starts, back, key, block = row[cut], at[cut], back[cut], key[cut], block[cut]
                # Whatever part of its block a run holds, all its suffixes hold these bytes.
                common = starts + back - block * BLOCK
                shared = hashes.spans(common, common - BLOCK + 1 + length)
                yield _batch([h1[first + row], h2[first + row], mix(shared + mix(key.view(np.uint64) + block.astype(np.uint64))),
                              _joined(hashes, starts, starts + n - 1, back, length), starts - offsets[row], n, back], _FIELDS)

    return run


def _last_digit(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h1, h2 = batch["h1"].to_numpy(), batch["h2"].to_numpy()
            for first, data, offsets in byte_chunks(batch["text"]):
                row, at, _, key = _positions(batch, first, offsets)
                yield _batch([h1[first + row], h2[first + row], key, RollingHash(data).spans(at, at + length),
                              at - offsets[row]], ["h1", "h2", "key", "content", "start"])

    return run


def _pass(runs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Drops runs that are alone; splits the others into fully repeated ones and those to sort on."""
    groups = (runs.groupBy("key").agg(F.count(F.lit(1)).alias("size"), (F.min("content") == F.max("content")).alias("equal"))
              .where("size > 1").drop("size"))
    kept = stored(runs.drop("content").join(groups, "key"), name)
    return kept.where("equal").select("h1", "h2", "start", "n"), kept.where("not equal").drop("equal")


def _with_texts(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The texts that hold any of ``runs``, each with its runs."""
    lists = runs.groupBy("h1", "h2").agg(F.collect_set(F.struct("start", "n", "back", "key")).alias("runs"))
    lists = lists.withColumn("runs", F.array_sort("runs"))
    return flag_members(texts, runs, "h1", "_any").where("_any").drop("_any").join(lists, ["h1", "h2"])


def _repeated(found: list[dict], length: int) -> Iterator[tuple[int, int]]:
    """The bytes that each row of repeated suffixes covers, in order. An entry with ``n`` = 0 takes
    the one suffix at ``start`` out of the run that holds it."""
    alone = sorted(x["start"] for x in found if not x["n"])
    k = 0
    for x in sorted((x for x in found if x["n"]), key=lambda x: x["start"]):
        start, end = x["start"], x["start"] + x["n"]
        while k < len(alone) and alone[k] < end:
            if start < alone[k]:
                yield start, alone[k] - 1 + length
            start = alone[k] + 1
            k += 1
        if start < end:
            yield start, end - 1 + length


def _cut(length: int):
    """Joins a text's repeated suffixes into spans and removes them."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, spans, kept = [], [], []
        for text, found in zip(batch["text"].cast(pa.binary()), batch["found"].to_pylist()):
            raw, out, at, parts = text.as_py() or b"", [], 0, []
            for start, end in _repeated(found or [], length):
                if out and start <= out[-1]["end"]:
                    out[-1]["end"] = max(end, out[-1]["end"])
                else:
                    out.append({"start": start, "end": end})
            for x in out:
                parts.append(raw[at:x["start"]])
                at = x["end"]
            sizes.append(len(raw))
            spans.append(out)
            kept.append(b"".join([*parts, raw[at:]]))
        return pa.RecordBatch.from_arrays(
            [batch["doc"], pa.array(sizes, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
             pa.array(kept, pa.binary())], ["doc", "n_bytes", "removed", "kept"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, CUT_ROWS):  # a batch may hold thousands of long texts
                yield cut(batch.slice(first, CUT_ROWS))

    return run


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """For each row of ``docs``, its columns but ``text``, and ``n_bytes``, ``removed`` (spans of the
    bytes that some string of ``length`` bytes covers which also starts elsewhere) and ``kept``
    (the other bytes)."""
    columns = [c for c in docs.columns if c not in ("text", "n_bytes", "removed", "kept")]
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.struct(F.lit(0).alias("_"), *columns).alias("doc"), text.alias("text"),
                        F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))
    texts = keyed.select("h1", "h2", "text").where(F.octet_length("text") >= length)
    runs = stored(texts.mapInArrow(_first_digit(length), _RUN), "repeat-runs")
    whole, mixed = _pass(runs, "repeat-groups")
    blocks = stored(_with_texts(texts, mixed).select("h1", "h2", "text", "runs")
                    .mapInArrow(_second_digit(length), _RUN), "repeat-blocks")
    parts, mixed = _pass(blocks, "repeat-parts")
    ends = (_with_texts(texts, mixed).select("h1", "h2", "text", "runs")
            .mapInArrow(_last_digit(length), "h1 bigint, h2 bigint, key bigint, content bigint, start int"))
    # The smallest values of a group of one are its only row, so no suffix is sent but for its count.
    alone = (ends.groupBy("key", "content").agg(F.count(F.lit(1)).alias("size"), *[F.min(c).alias(c) for c in ("h1", "h2", "start")])
             .where("size = 1").select("h1", "h2", "start", F.lit(0).alias("n")))
    found = stored(whole.union(parts).union(mixed.select("h1", "h2", "start", "n")).union(alone).groupBy("h1", "h2")
                   .agg(F.collect_set(F.struct("start", "n")).alias("found")), "repeat-spans")
    marked = flag_members(keyed, found, "h1", "_any")
    doc = keyed.schema["doc"]
    schema = T.StructType([doc, T.StructField("n_bytes", T.LongType()),
                           T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                                                              T.StructField("end", T.IntegerType())]))),
                           T.StructField("kept", T.BinaryType())])
    cut = (marked.where("_any").join(found, ["h1", "h2"], "left").select("doc", "text", "found")
           .mapInArrow(_cut(length), schema))
    clean = marked.where("not _any").select(
        "doc", F.octet_length("text").cast("long").alias("n_bytes"),
        F.array().cast(schema["removed"].dataType).alias("removed"), F.col("text").cast("binary").alias("kept"))
    return cut.union(clean).select(*[F.col("doc")[c].alias(c) for c in columns], "n_bytes", "removed", "kept")
