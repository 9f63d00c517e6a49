"""Approximate nearest neighbours by inner product, with cross-polytope hashing.

The vectors are dealt evenly over parts, and every query is sent once to each part. Inside a part,
fast Hadamard transforms with random signs rotate the vectors, and a vector's bucket is the signed
axis nearest to it; in a large part the axis of a second rotation divides the buckets further. A
query passes over a bucket when vectors as near as the ``k`` best it has found so far would rarely
lie there: the rotation is random, so how far two vectors' coordinates on an axis differ follows
from their angle alone, whatever the data. All other vectors are compared with it exactly.

Each vector is sent once. There are few parts until they would outgrow ``PART_BYTES``, so what is
sent grows with the rows.

Hashing needs vectors of one length, so vectors are grouped by their length to within a factor of
two and, inside a group, get one more component that fills them up to the group's longest; the
largest inner product is then the smallest angle. Equal vectors are searched as one and answered
for each of their ids, so a vector that holds a third of all rows costs one row. A bucket of any
size is compared in blocks; none is cut short.

Defined results: vectors that are null, zero or of another dimension than most, or that hold a
null, an infinity or a NaN, take no part, nor do rows without an id; of several vectors under one
id the smallest counts; with fewer candidates than asked for, all that were found are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from danmuflow.llm.storage import stored

PART_ROWS, PARTS, PART_BYTES = 8192, 16, 128 << 20
LEAST_SEEN, BUCKET_ROWS = 1000, 128
BLOCK, HASHED, QUERIES = 4096, 512, 1024
SURE = 1.65  # standard deviations: a bucket is passed over if it would hold one in twenty such vectors or fewer


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised Walsh-Hadamard transform of each row; the width is a power of two."""
    rows, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(rows, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows, width)
        half *= 2
    return x / np.sqrt(width)


def axis_scores(x: np.ndarray, table: int, axes: int | None = None) -> np.ndarray:
    """How near each row is to every signed axis, or the first ``axes`` of them, after the rotation of ``table``."""
    width = 1 << (x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, width))
    for flip in signs:
        x = hadamard(x * flip)
    x = x[:, :axes]
    return np.concatenate([x, -x], 1)


def _filled(x: np.ndarray, longest: float, shortest: float) -> np.ndarray:
    """Rows scaled to the group's longest vector, with the component that makes up the difference."""
    x = x / longest
    if shortest > 0.999 * longest:
        return x
    return np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(1)))])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Bucket(NamedTuple):
    start: int
    end: int
    longest: float  # of the vectors of its group
    filled: bool
    codes: tuple[int, ...]  # its axis in each rotation
    heights: np.ndarray  # its vectors' mean coordinates on these axes
    spread: float  # how much they differ, weighted by height


class Part:
    """Vectors in the order of their buckets, searched by blocks of queries."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        norms = np.concatenate([np.linalg.norm(x[i:i + BLOCK].astype(np.float64), axis=1) for i in range(0, len(x), BLOCK)])
        band = np.round(np.log2(norms)).astype(int)
        width = 1 << (x.shape[1] - 1).bit_length()
        axes = len(x) // (2 * width * BUCKET_ROWS) // 2
        self.axes = [width] + ([min(width, 1 << axes.bit_length() - 1)] if axes else [])
        codes, scores = np.zeros((len(x), len(self.axes)), np.int32), np.zeros((len(x), len(self.axes)))
        groups = {g: (norms[band == g].max(), norms[band == g].min()) for g in np.unique(band).tolist()}
        for g, (longest, shortest) in groups.items():
            own = np.flatnonzero(band == g)
            for rows in np.split(own, range(HASHED, len(own), HASHED)):
                filled = _filled(x[rows].astype(np.float64), longest, shortest)
                for table, axes in enumerate(self.axes):
                    near = axis_scores(filled, table, axes if table else None)
                    codes[rows, table] = near.argmax(1)
                    scores[rows, table] = near.max(1)
        order = np.lexsort([*codes.T[::-1], band])
        self.ids, self.x, band, codes, scores = ids[order], x[order], band[order], codes[order], scores[order]
        keys = np.column_stack([band, codes])
        cuts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1), [True]]))
        self.buckets = []
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            longest, shortest = groups[int(band[start])]
            heights = scores[start:end].mean(0)
            self.buckets.append(Bucket(start, end, longest, shortest <= 0.999 * longest, tuple(codes[start].tolist()),
                                       heights, float((scores[start:end] @ heights).std())))
        self.compared = 0

    def _axis_scores(self, q: np.ndarray) -> dict[bool, list[np.ndarray]]:
        """Of unit queries, for vectors without and with a component that fills them up."""
        return {filled: [axis_scores(np.pad(q, ((0, 0), (0, int(filled)))), table, axes if table else None)
                         for table, axes in enumerate(self.axes)] for filled in {b.filled for b in self.buckets}}

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, id, score)`` of the ``k`` best vectors for each query, and of those level with the last."""
        exact = queries.astype(np.float64)
        unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
        near, quick = self._axis_scores(unit), unit.astype(self.x.dtype)
        error = 4 * self.x.shape[1] * float(np.finfo(self.x.dtype).eps)
        norms = np.linalg.norm(exact, axis=1)

        # The k-th best of some vectors is a first bound on the k-th best of all.
        some = np.linspace(0, len(self.x) - 1, min(len(self.x), max(LEAST_SEEN, len(self.x) // 64))).astype(int)
        bound = np.full(len(unit), -np.inf)
        if len(some) >= k:
            bound = np.partition(quick @ self.x[some].T, len(some) - k, axis=1)[:, len(some) - k].astype(np.float64)
            bound -= error * max(b.longest for b in self.buckets)
        best = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        found, waiting = [], 0

        def settle() -> None:
            nonlocal best, found, waiting
            at, row, score = map(np.concatenate, zip(best, *found))
            order = np.lexsort([self.ids[row], -score, at])
            at, row, score = at[order], row[order], score[order]
            first = np.searchsorted(at, np.arange(len(unit)))
            full = np.flatnonzero(np.searchsorted(at, np.arange(len(unit)), "right") - first >= k)
            last = np.full(len(unit), -np.inf)
            last[full] = score[first[full] + k - 1]
            # Vectors level with the last place stay in, so ties are settled by id later on.
            last -= 1e-12 * np.abs(np.where(np.isfinite(last), last, 0))
            bound[:] = np.maximum(bound, last / norms)
            keep = score >= last[at]
            best, found, waiting = (at[keep], row[keep], score[keep]), [], 0

        for b in self.buckets:
            ask = np.arange(len(unit))
            if len(self.x) > LEAST_SEEN:
                angle = np.clip(bound / b.longest, -1, 1)
                mean = b.heights @ b.heights
                width = near[b.filled][0].shape[1] / 2
                score = sum(h * s[:, c] for h, s, c in zip(b.heights, near[b.filled], b.codes))
                doubt = np.sqrt((1 - angle ** 2) * mean / width + (angle * b.spread) ** 2)
                ask = np.flatnonzero((score >= angle * mean - SURE * doubt) | (bound == -np.inf))
            for start in range(b.start, b.end if len(ask) else b.start, BLOCK):
                end = min(start + BLOCK, b.end)
                self.compared += len(ask) * (end - start)
                low = (bound[ask] - error * b.longest).astype(self.x.dtype)[:, None]
                at, row = np.divmod(np.flatnonzero(~(quick[ask] @ self.x[start:end].T < low)), end - start)
                at, row = ask[at], row + start
                found.append((at, row, np.einsum("ij,ij->i", exact[at], self.x[row].astype(np.float64))))
                waiting += len(at)
                if waiting > k * len(unit):
                    settle()
        settle()
        at, row, score = best
        return at, self.ids[row], score


def _search(k: int):
    """Reads a part's vectors, which come first, and then answers its queries batch by batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = [], None
        for batch in batches:
            query = batch["query"].to_numpy(zero_copy_only=False)
            own, asking = (batch.filter(pa.array(mask)) for mask in (~query, query))
            if own.num_rows:
                held.append((own["rep"].to_numpy(), _matrix(own["vec"])))
            if not asking.num_rows or not held and part is None:
                continue
            if part is None:
                part = Part(*map(np.concatenate, zip(*held)))
                held = []
            for first in range(0, asking.num_rows, QUERIES):
                some = asking.slice(first, QUERIES)
                at, ids, scores = part.search(_matrix(some["vec"]), k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (some["rep"].to_numpy()[at], ids, scores)],
                                                 ["query_rep", "rep", "score"])

    return run


def part_count(rows: int, row_bytes: int) -> int:
    """Over how many parts the vectors are dealt."""
    return max(min(PARTS, -(-rows // PART_ROWS)), -(-rows * row_bytes // PART_BYTES), 1)


def dealt(distinct: DataFrame, parts: int) -> DataFrame:
    """Each vector once, in one part, and each query once in every part."""
    own = distinct.select(F.pmod(F.xxhash64("rep"), F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("query"), "rep", "vec")
    asking = distinct.where("asked").select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                                            F.lit(True).alias("query"), "rep", "vec")
    return own.union(asking)


def nearest_neighbours(vectors: DataFrame, asked: Column, k: int = 20, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other rows of every row where ``asked`` holds."""
    norm = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    rows = (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vec"), asked.alias("asked"))
            .where(F.col("id").isNotNull() & ~F.exists("vec", lambda x: x.isNull() | F.isnan(x)))
            .withColumn("norm", norm).where((F.col("norm") > 0) & (F.col("norm") < float("inf"))))
    rows = rows.groupBy("id").agg(F.min("vec").alias("vec"), F.max("asked").alias("asked"))
    common = rows.groupBy(F.size("vec").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    rows = stored(rows.where(F.size("vec") == (common["d"] if common else 0)), "vectors")

    # Equal vectors: the smallest ids answer for all of them, one more than asked for as a query leaves itself out.
    first = Window.partitionBy("vec").orderBy("id")
    copies = (rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
              .groupBy("vec").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    queries = rows.where("asked").select("vec", F.col("id").alias("query_id"))
    distinct = stored(copies.join(queries.select("vec").distinct().withColumn("asked", F.lit(True)), "vec", "left")
                      .select("vec", "ids", F.col("ids")[0].alias("rep"), F.coalesce("asked", F.lit(False)).alias("asked")),
                      "distinct-vectors")

    width = 4 if vectors.schema[vector].dataType.elementType.typeName() == "float" else 8
    parts = part_count(distinct.count(), width * (common["d"] if common else 1))
    found = (dealt(distinct, parts).repartitionById(parts, F.col("part")).sortWithinPartitions("query")
             .select("query", "rep", "vec").mapInArrow(_search(k + 1), "query_rep bigint, rep bigint, score double"))
    best = Window.partitionBy("query_rep").orderBy(F.desc("score"), "rep")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    answers = (found.join(distinct.select("rep", "ids"), "rep")
               .groupBy("query_rep").agg(F.array_sort(F.flatten(F.collect_list(F.transform(
                   "ids", lambda i: F.struct((-F.col("score")).alias("far"), i.alias("id")))))).alias("near")))
    asked_by = (queries.join(distinct.where("asked").select("vec", F.col("rep").alias("query_rep")), "vec")
                .select("query_id", "query_rep"))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (asked_by.join(answers, "query_rep").select("query_id", F.posexplode(others).alias("n", "x"))
            .select("query_id", (F.col("n") + 1).alias("rank"), F.col("x.id").alias("vec_id"), (-F.col("x.far")).alias("score")))
