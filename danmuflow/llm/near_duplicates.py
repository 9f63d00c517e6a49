"""Near-duplicate texts by ProbMinHash signatures.

A text is its runs of five words, each weighted by how often it occurs. Every run sends
arrivals of a Poisson process whose rate is its weight to random registers, and each register
keeps the run that arrives first. Runs stop early, once all registers hold earlier arrivals
than any they could still send. Two texts agree in a register with a chance equal to their
probability Jaccard similarity, which is the plain Jaccard similarity where no run repeats.

Registers are hashed in bands. Texts that share a band are compared exactly with the band's
first text, and similar ones joined into classes. Where a band still holds more than one class,
signatures find the other pairs that may be similar, block by block, and these are compared
exactly too. So no group of copies is ever spelled out pair by pair, and no link is lost.

Defined results: a text of one to four words is one run; wordless texts are similar only to equal
ones; a null text is similar to none; rows under one id are one document; rows without an id have
no class. Very long texts are read whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from danmuflow.llm.components import connected_components
from danmuflow.llm.storage import flag_members, stored
from danmuflow.llm.textbytes import Words, byte_chunks, mix

SHINGLE, BANDS, ROWS = 5, 24, 5
REGISTERS = BANDS * ROWS
ARRIVALS = 1000  # first batch of arrivals per text: enough to reach all registers most of the time
SIGNED = 256  # texts whose arrivals are in memory at a time
BLOCK = 1024
ROUNDING = 1e-9  # how far below its true value a similarity, a sum of fractions, may come out at most


def shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, run, weight)`` for the distinct runs of every text."""
    found = [words.grams(size)]
    for short in range(1, size):  # a text of fewer words is one run of all its words
        at, hashes = words.grams(short)
        whole = words.counts[np.searchsorted(words.bounds, at, "right") - 1] == short
        found.append((at[whole], hashes[whole]))
    at, hashes = (np.concatenate(x) for x in zip(*found))
    row = (np.searchsorted(words.bounds, at, "right") - 1).astype(np.uint64)
    keys = np.sort(row << np.uint64(40) | hashes >> np.uint64(24))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return ((keys[first] >> np.uint64(40)).astype(np.int64), keys[first] & np.uint64((1 << 40) - 1),
            np.diff(first, append=len(keys)))


def signatures(rows: int, text: np.ndarray, run: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The run that arrives first in each register of each text."""
    earliest, owner = np.full(rows * REGISTERS, np.inf), np.zeros(rows * REGISTERS, np.uint64)
    sends = np.maximum(1, ARRIVALS // np.maximum(np.bincount(text, minlength=rows), 1))
    clock, sent = np.zeros(len(run)), np.zeros(len(run), np.int64)
    while len(run):
        n = sends[text]
        ends = np.cumsum(n)
        of = np.repeat(np.arange(len(run)), n)
        nth = np.arange(len(of)) - (ends - n)[of] + sent[of]
        random = mix(run[of] * np.uint64(0x9E3779B97F4A7C15) + mix(nth.astype(np.uint64) + np.uint64(1)))
        waits = np.cumsum(-np.log(((random >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53) / weight[of])
        time = waits - np.concatenate([[0.0], waits])[(ends - n)[of]] + clock[of]
        slot = text[of] * REGISTERS + (random % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        won = time == earliest[slot]
        owner[slot[won]] = run[of[won]]
        clock, sent = time[ends - 1], sent + n
        more = clock < earliest.reshape(rows, REGISTERS).max(1)[text]
        text, run, weight, clock, sent = text[more], run[more], weight[more], clock[more], sent[more]
    return owner.reshape(rows, REGISTERS)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in byte_chunks(batch["text"], max_rows=SIGNED):
            words = Words(data, offsets)
            rows = len(words.counts)
            owner = signatures(rows, *shingles(words))
            band = np.zeros((rows, BANDS), np.uint64)
            for k in range(ROWS):
                band = mix(band + owner.reshape(rows, BANDS, ROWS)[:, :, k] + np.uint64(k + 1))
            spoken, text = words.counts > 0, batch["text"].slice(first, rows)
            known = text.is_valid().to_numpy(zero_copy_only=False)
            copy = [hashlib.blake2b(data[a:b].tobytes(), digest_size=16).digest() if ok else None
                    for a, b, ok in zip(offsets[:-1], offsets[1:], known)]
            prints = (owner & np.uint64(0xFFFF)).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, rows), pa.array(copy, pa.binary()),
                 pa.array([b if s else None for b, s in zip(band.view(np.int64), spoken)], pa.list_(pa.int64())),
                 pa.array([p.tobytes() for p in prints], pa.binary())], ["doc_id", "copy", "bands", "prints"])


def probability_jaccard(a: dict[int, int], b: dict[int, int]) -> float:
    """Exact similarity of two weighted sets, in the order of their weights' ratios."""
    keys = list(a.keys() | b.keys())
    x, y = (np.array([w.get(k, 0) for k in keys], float) for w in (a, b))
    with np.errstate(divide="ignore"):
        ratio = x / y
    order = np.argsort(ratio, kind="stable")
    x, y, ratio = x[order], y[order], ratio[order]
    from_here = np.concatenate([np.cumsum(x[::-1])[::-1], [0.0]])
    before = np.concatenate([[0.0], np.cumsum(y)])
    both = np.flatnonzero((x > 0) & (y > 0))
    cut = np.searchsorted(ratio, ratio[both], "left")
    return float((1 / (from_here[cut] / x[both] + before[cut] / y[both])).sum())


def _weighted_sets(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct runs, in order, and their weights."""
    out = []
    for _, data, offsets in byte_chunks(column):
        words = Words(data, offsets)
        text, run, weight = shingles(words)
        cuts = np.searchsorted(text, np.arange(len(words.counts) + 1))
        out += [(run[a:b], weight[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    return out


def _alike(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    return probability_jaccard(*(dict(zip(run.tolist(), weight.tolist())) for run, weight in (a, b)))


def reaches(similarity, threshold: float):
    """Whether similarities are at the threshold or above, whichever way they were summed."""
    return similarity >= threshold - ROUNDING


def _similar(threshold: float):
    """Keeps the pairs whose texts are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                pairs = zip(_weighted_sets(batch["text"]), _weighted_sets(batch["other"]))
                keep = [reaches(_alike(a, b), threshold) for a, b in pairs]
                yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    return run


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, text)`` of at least the documents in ``ids``, without shuffling the whole corpus."""
    keys = ids.toDF("id").withColumn("_hash", F.xxhash64("id"))
    texts = docs.select(F.col("doc_id").alias("id"), "text", F.xxhash64("doc_id").alias("_hash"))
    return flag_members(texts, keys, "_hash", "_any").where("_any").select("id", "text")


def _links(docs: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(u, v)`` whose texts are similar, compared in full."""
    pairs = stored(pairs, "pairs")
    texts = _texts_of(docs, pairs.select("u").union(pairs.select("v")))
    return stored(pairs.join(texts.toDF("u", "text"), "u").join(texts.toDF("v", "other"), "v")
                  .select("u", "v", "text", "other").mapInArrow(_similar(threshold), "u bigint, v bigint"), "links")


class WeightedSets:
    """Weighted sets that are compared one with many, exactly.

    The similarity of two sets depends only on how many runs have each pair of weights, so these
    are counted, and few weights make few counts.
    """

    CELLS = 1 << 21  # counts held at once

    def __init__(self, sets: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.sizes = np.array([len(run) for run, _ in sets], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        names, self.run = np.unique(np.concatenate([run for run, _ in sets]), return_inverse=True)
        self.weights, self.level = np.unique(np.concatenate([weight for _, weight in sets]), return_inverse=True)
        self.held = np.zeros(len(names), np.int64)

    def similarities(self, one: int, others: np.ndarray) -> np.ndarray:
        """Probability Jaccard similarity of set ``one`` with each of ``others``."""
        own = slice(self.starts[one], self.starts[one] + self.sizes[one])
        levels, place = np.unique(self.level[own], return_inverse=True)
        width = len(self.weights) + 1
        x = np.repeat(np.concatenate([[0.0], self.weights[levels]]), width)
        y = np.tile(np.concatenate([[0.0], self.weights]), len(levels) + 1)
        order = np.argsort(x / np.maximum(y, 1e-300), kind="stable")
        x, y = x[order], y[order]
        both = (x > 0) & (y > 0)
        self.held[self.run[own]] = place + 1
        step, out = max(1, self.CELLS // len(order)), [np.zeros(0)]
        for first in range(0, len(others), step):
            part = others[first:first + step]
            size = self.sizes[part]
            entry = np.arange(size.sum()) + np.repeat(self.starts[part] - np.cumsum(size) + size, size)
            cell = self.held[self.run[entry]] * width + self.level[entry] + 1
            cell += np.repeat(np.arange(len(part)) * len(order), size)
            count = np.bincount(cell, minlength=len(part) * len(order)).reshape(len(part), -1, width)
            count[:, 1:, 0] = np.bincount(place) - count[:, 1:].sum(2)  # runs of ``one`` alone
            count = count.reshape(len(part), -1)[:, order]
            from_here = np.cumsum((count * x)[:, ::-1], 1)[:, ::-1][:, both]
            before = (np.cumsum(count * y, 1) - count * y)[:, both]
            out.append((count[:, both] / (from_here / x[both] + before / y[both])).sum(1))
        self.held[self.run[own]] = 0
        return np.concatenate(out)


def _joining_pairs(sets: WeightedSets, x: np.ndarray, y: np.ndarray, classes: np.ndarray,
                   threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Those similar pairs ``(x[i], y[i])`` that join two classes; ``x`` is in order.

    Pairs whose classes an earlier pair has joined need no comparison.
    """
    classes, found = classes.copy(), [np.zeros((2, 0), np.int64)]
    ones, cuts = np.unique(x, return_index=True)
    for one, others in zip(ones, np.split(y, cuts[1:])):
        others = others[classes[others] != classes[one]]
        if len(others):
            near = others[reaches(sets.similarities(one, others), threshold)]
            joined, first = np.unique(classes[near], return_index=True)
            found.append(np.stack([np.full(len(first), one), near[first]]))
            classes[np.isin(classes, joined)] = classes[one]
    return tuple(np.concatenate(found, 1))


def _other_links(threshold: float):
    """Similar pairs that join the classes of one block.

    Signatures rule out most pairs; the others are compared exactly.
    """
    spread = (REGISTERS * threshold * (1 - threshold)) ** 0.5
    least = int(REGISTERS * threshold - 4 * spread)

    def run(table: pa.Table) -> pa.Table:
        ids, classes, side = (table[c].to_numpy() for c in ("id", "component", "side"))
        prints = np.frombuffer(b"".join(table["prints"].to_pylist()), np.uint16).reshape(len(ids), REGISTERS)
        left, right, band = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0), table["band"][0].as_py()
        found = [np.zeros((2, 0), np.int64)]
        for first in range(0, len(left), 32):
            part = left[first:first + 32]
            agree = np.zeros((len(part), len(right)), np.uint8)
            earlier = np.zeros(agree.shape, bool)  # pairs that an earlier band's bucket holds too
            for k in range(BANDS):
                same = np.zeros_like(agree)
                for r in range(k * ROWS, k * ROWS + ROWS):
                    same += prints[part, None, r] == prints[None, right, r]
                agree += same
                if k < band:
                    earlier |= same == ROWS
            once = (part[:, None] < right) | (side[part, None] != 0)
            a, b = np.nonzero((agree >= least) & once & ~earlier & (classes[part, None] != classes[None, right]))
            found.append(np.stack([part[a], right[b]]))
        a, b = np.concatenate(found, 1)
        if len(a):
            used = np.unique(np.concatenate([a, b]))
            sets = _weighted_sets(table["text"].combine_chunks().take(pa.array(used)))
            a, b = _joining_pairs(WeightedSets(sets), np.searchsorted(used, a), np.searchsorted(used, b),
                                  classes[used], threshold)
            a, b = used[a], used[b]
        return pa.table([np.maximum(ids[a], ids[b]), np.minimum(ids[a], ids[b])], ["u", "v"])

    return run


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, class_id)`` for every row of ``docs``; a class is named by its smallest id."""
    docs = docs.select("doc_id", "text")
    signed = stored(docs.mapInArrow(_sign, "doc_id bigint, copy binary, bands array<bigint>, prints binary"), "signatures")
    # Equal texts are one member of their class, whatever their number.
    texts = stored(signed.where("doc_id is not null and copy is not null").groupBy("copy")
                   .agg(F.min(F.struct("doc_id", "bands", "prints")).alias("one"))
                   .select("copy", F.col("one.doc_id").alias("id"), "one.bands", "one.prints"), "distinct-texts")
    members = texts.select("id", F.posexplode("bands").alias("band", "value"))
    buckets = (members.groupBy("band", "value").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
               .where("n > 1"))
    grouped = stored(members.join(buckets, ["band", "value"]), "buckets")
    tried = grouped.where("id <> first").select(F.col("id").alias("u"), F.col("first").alias("v")).distinct()
    links = _links(docs, tried, threshold)
    # Rows under one id with different texts are one document: their texts are linked by the id itself.
    classes = stored(connected_components(links), "classes")

    placed = grouped.where("n > 2").join(classes, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = (placed.where("id <> first").groupBy("band", "value")
             .agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high"))
    parts = F.expr(f"int(n div {BLOCK}) + 1")
    own = F.expr(f"int(pmod(xxhash64(id), int(n div {BLOCK}) + 1))")
    spread = (placed.where("id <> first").join(mixed, ["band", "value"]).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .select("band", "value", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                      F.signum(F.col("own") - F.col("other")).cast("int").alias("side"), "id", "component")
              .join(texts.select("id", "prints"), "id"))
    spread = stored(spread, "mixed-buckets")
    spread = spread.join(_texts_of(docs, spread.select("id")).toDF("id", "text"), "id")
    more = stored(spread.groupBy("band", "value", "a", "b")
                  .applyInArrow(_other_links(threshold), "u bigint, v bigint").distinct(), "links")
    if not more.isEmpty():
        classes = stored(connected_components(links.union(more)), "classes")
    return (signed.select("doc_id", "copy").join(texts.select("copy", "id"), "copy", "left").join(classes, "id", "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id")).alias("class_id")))
