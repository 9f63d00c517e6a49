"""Toxicity scores from a counterfactually regularised classifier.

A text is described by how often each of its words, and each word's first letters,
occur per word of the text (hashed to a fixed number of slots), so short and long texts
compare. A logistic regression learns from labelled texts. Naming a group of people is
not toxic by itself, so every labelled text that names one is also read with the group
swapped for another of its kind, and training penalises any difference between the two
scores. Corpora seldom name groups, so a share of the other labelled texts is read a second
time with a group named in it, which must not change the score either.

Defined results: a null or empty text gets the score of a text without evidence; rows
without a label are not learned from; without labels of both kinds every score is the
share of toxic labels (0 without any); a very long text is scored whole.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from danmuflow.llm.textbytes import LOWER_CODES, RollingHash, Words, byte_chunks

SLOTS = 1 << 18
PREFIX_BYTES = (3, 4, 5, 6, 8)
SCALE = 50.0
NAMED_SHARE = 4  # one in so many texts without a group gets one

# Words that name groups of people, by kind; a swap stays inside its kind.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino"), ("immigrants", "refugees", "natives"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"), ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
_NEXT = {term: kind[(i + 1) % len(kind)] for kind in IDENTITY_TERMS for i, term in enumerate(kind)}
_TERMS = re.compile(r"\b(" + "|".join(sorted(_NEXT, key=len, reverse=True)) + r")\b", re.IGNORECASE)


def swap_identities(text: str) -> str:
    """The text with every group of people replaced by the next one of its kind."""
    return _TERMS.sub(lambda m: _NEXT.get(m[0].lower(), m[0]), text)


def name_identity(text: str, share: int) -> str:
    """For one text in ``share``, the text with a group of people named in it; otherwise the text itself.

    A checksum of the text picks the texts, the group and its place.
    """
    pick, chosen = divmod(zlib.crc32(text.encode("utf-8", "replace")), share)
    if chosen or not text:
        return text
    terms = list(_NEXT)
    place = text.find(" ", pick % len(text)) % (len(text) + 1)  # the end, if no space follows
    return f"{text[:place]} {terms[pick % len(terms)]}{text[place:]}"


def _slots(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, text of each feature, slot of each feature, words per text)`` by chunk."""
    for first, data, offsets in byte_chunks(texts):
        words = Words(data, offsets)
        hashes = RollingHash(data, LOWER_CODES)
        text = np.repeat(np.arange(len(words.counts)), words.counts)
        rows, keys = [text], [words.hashes]
        for size in PREFIX_BYTES:
            longer = words.ends - words.starts > size
            rows.append(text[longer])
            keys.append(hashes.spans(words.starts[longer], words.starts[longer] + size) + np.uint64(size))
        yield first, np.concatenate(rows), (np.concatenate(keys) % np.uint64(SLOTS)).astype(np.int64), words.counts


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, cuts, slots, values)`` by chunk: row ``first + i`` has the distinct slots
    from ``cuts[i]`` to ``cuts[i + 1]``.

    A value grows with the slot's share of the text's words up to 1, so one word in fifty
    counts as much as any higher share.
    """
    for first, rows, slots, counts in _slots(texts):
        keys = np.sort(rows * SLOTS + slots)
        at = np.flatnonzero(np.diff(keys, prepend=-1))
        rows, slots = keys[at] // SLOTS, keys[at] % SLOTS
        share = np.diff(at, append=len(keys)) / np.maximum(counts, 1)[rows]
        yield (first, np.searchsorted(rows, np.arange(len(counts) + 1)), slots.astype(np.int32),
               np.minimum(SCALE * share, 1).astype(np.float32))


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.full(len(texts), self.bias)
        for first, cuts, slots, values in _features(texts):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[slots] * values, dtype=np.float64)])
            out[first:first + len(cuts) - 1] += sums[cuts[1:]] - sums[cuts[:-1]]
        return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


def _vectors(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct slots and their values."""
    return [(slots[a:b], values[a:b]) for _, cuts, slots, values in _features(texts)
            for a, b in zip(cuts[:-1], cuts[1:])]


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of labelled texts and, where there is one, of the same text with another group named in it."""
    for batch in batches:
        texts = [t or "" for t in batch["text"].to_pylist()]
        swapped = [name_identity(t, NAMED_SHARE) if (s := swap_identities(t)) == t else s for t in texts]
        changed = [i for i, t in enumerate(texts) if swapped[i] != t]
        plain = _vectors(pa.array(texts, pa.string()))
        other = dict(zip(changed, _vectors(pa.array([swapped[i] for i in changed], pa.string()))))
        pairs = [other.get(i, (np.zeros(0, np.int32), np.zeros(0, np.float32))) for i in range(len(texts))]
        yield pa.RecordBatch.from_arrays(
            [batch["toxic"].cast(pa.int32())] + [pa.array([x[k].tobytes() for x in side], pa.binary())
                                                 for side in (plain, pairs) for k in (0, 1)],
            ["toxic", "slots", "values", "swapped_slots", "swapped_values"])


def _flat(slots: list[bytes], values: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each text's features in the joined arrays, slots and values."""
    sizes = np.array([len(x) // 4 for x in slots], np.int64)
    return (np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64),
            np.frombuffer(b"".join(slots), np.int32), np.frombuffer(b"".join(values), np.float32))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 8000, epochs: int = 10, l2: float = 3e-5,
                 counterfactual: float = 1.0, seed: int = 7) -> ToxicityModel:
    """Fits on the texts of ``docs`` that ``labels`` marks in ``toxic`` as 1 or 0, by ``doc_id``.

    At most ``sample`` labels are used, picked by a hash of their id, which bounds the
    driver's memory. ``counterfactual`` weighs the squared score change when another group is named.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(sample))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
            .mapInArrow(_training_rows, "toxic int, slots binary, values binary, "
                                        "swapped_slots binary, swapped_values binary").toArrow())
    label = rows["toxic"].to_numpy().astype(float)
    if len(set(label)) < 2:
        return ToxicityModel(np.zeros(SLOTS), 50.0 if label.sum() else -50.0)
    plain = _flat(rows["slots"].to_pylist(), rows["values"].to_pylist())
    swapped = _flat(rows["swapped_slots"].to_pylist(), rows["swapped_values"].to_pylist())
    del rows
    return _learn(label, plain, swapped, epochs, l2, counterfactual, seed)


def _learn(label: np.ndarray, plain: tuple, swapped: tuple, epochs: int, l2: float, counterfactual: float,
           seed: int) -> ToxicityModel:
    """Stochastic gradient steps with adaptive moments over the sampled texts."""

    def part(of: tuple, i: int) -> tuple[np.ndarray, np.ndarray]:
        return of[1][of[0][i]:of[0][i + 1]], of[2][of[0][i]:of[0][i + 1]]

    named = np.diff(swapped[0]) > 0
    rng = np.random.default_rng(seed)
    weights, bias = np.zeros(SLOTS), float(np.log(label.mean() / (1 - label.mean())))
    mean, square = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    steps = 0
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for batch in np.array_split(order, max(16, len(order) // 500)):
            if not len(batch):
                continue
            steps += 1
            own = [part(plain, i) for i in batch]
            at = np.repeat(np.arange(len(batch)), [len(x[0]) for x in own])
            slot, value = (np.concatenate([x[k] for x in own]) for k in (0, 1))
            score = np.bincount(at, weights[slot] * value, len(batch)) + bias
            error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - label[batch]) / len(batch)
            slope = np.empty(SLOTS + 1)
            slope[:-1] = np.bincount(slot, error[at] * value, SLOTS) + l2 * weights
            slope[-1] = error.sum()
            for i in batch[named[batch]]:
                (a, x), (b, y) = part(swapped, i), part(plain, i)
                gap = 2 * counterfactual * (weights[a] @ x - weights[b] @ y) / len(batch)
                np.add.at(slope, a, gap * x)
                np.add.at(slope, b, -gap * y)
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            move = 0.1 * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.99 ** steps)) + 1e-7)
            weights -= move[:-1]
            bias -= float(move[-1])
    return ToxicityModel(weights.astype(np.float32), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text, in place of any column of that name."""
    if score in docs.columns:
        docs = docs.drop(score)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.scores(batch[text]))],
                                             [*batch.schema.names, score])

    return docs.mapInArrow(add, schema)
