"""Licence notices in texts, by an exact set-similarity join between templates and text blocks.

A template is a set of words. Texts are cut into overlapping blocks, each twice as long as the
template and starting half-way through the one before, so any stretch of a template's length lies
whole in one block. A block matches if it holds at least ``threshold`` of the template's words.

Words are ordered by how often they occur in all texts, rarest first. Of a template, only as many of
the rarest words need be looked up as could be missing and one more (prefix filter): a matching block
holds one of them. Blocks with too few template words (length filter), and those in which too few are
left after the first shared one (positional filter), are skipped; the words of the others are compared.
The templates are given by the caller and go to every task, so texts are never shuffled.

A ``phrase`` is a template whose words must all stand in the text one after another. It is found by the
same join, asking for all its words, and its order is checked where they meet.

Defined results: null and empty texts hold no words and nothing is found in them; very long texts are
read whole; rows are judged one by one, whatever their ids; the new columns replace columns of the same
names; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from danmuflow.llm.textbytes import Words, byte_chunks

FOUND = T.StructType([
    T.StructField("label", T.StringType(), False),
    T.StructField("phrase", T.BooleanType(), False),
    T.StructField("start", T.LongType(), False),  # in words from 0, end exclusive
    T.StructField("end", T.LongType(), False),
    T.StructField("containment", T.DoubleType(), False),  # share of the template's words in the block
])

# Names of licences as texts give them.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Opening words of common licence notices.
NOTICES = {
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files, to deal in the Software without restriction",
    "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met",
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "gpl-notice": "This work is licensed under the GNU General Public License",
    "cc-notice": "This work is licensed under a Creative Commons Attribution International License",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License",
}


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return Words(data, np.array([0, len(data)])).hashes


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start up to its end, and which range each belongs to."""
    sizes = ends - starts
    of = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(of)) - (np.cumsum(sizes) - sizes)[of] + starts[of], of


@dataclass
class _Class:
    """Templates of about one length, which share their blocks. Words are ranks, rarest first."""

    step: int  # blocks start this many words apart and are twice as long
    words: np.ndarray  # per rank: whether it is a word of any of these templates
    needed: np.ndarray  # per template: words that a block must hold
    sizes: np.ndarray
    members: np.ndarray  # sorted template * n_ranks + rank
    prefix: np.ndarray  # (rank, template, position in the template) in order of rank
    templates: list[int]


class Templates:
    """Notices and phrases, indexed by their words in order of how rare these are."""

    def __init__(self, notices: Mapping[str, str], phrases: Mapping[str, str], threshold: float) -> None:
        self.labels = [*notices, *phrases.values()]
        self.orders = [_hashes(text) for text in [*notices.values(), *phrases]]
        self.is_phrase = [False] * len(notices) + [True] * len(phrases)
        if not all(map(len, self.orders)):
            raise ValueError("a template without words")
        self.vocabulary = np.unique(np.concatenate(self.orders))
        self.shares = [1.0 if phrase else threshold for phrase in self.is_phrase]

    def order_by(self, counts: np.ndarray) -> None:
        self.ranks = np.empty(len(counts), np.int64)
        self.ranks[np.lexsort((self.vocabulary, counts))] = np.arange(len(counts))
        steps = [1 << (len(order) - 1).bit_length() for order in self.orders]
        self.classes = [self._class(step, [t for t, s in enumerate(steps) if s == step]) for step in sorted(set(steps))]

    def _class(self, step: int, templates: list[int]) -> _Class:
        sets = [np.sort(self.ranks[np.searchsorted(self.vocabulary, np.unique(self.orders[t]))]) for t in templates]
        sizes = np.array([len(s) for s in sets])
        needed = np.array([int(np.ceil(self.shares[t] * len(s) - 1e-9)) for t, s in zip(templates, sets)])
        known = np.zeros(len(self.ranks), bool)
        known[np.concatenate(sets)] = True
        prefix = sorted((rank, k, i) for k, s in enumerate(sets) for i, rank in enumerate(s[:len(s) - needed[k] + 1]))
        members = np.sort(np.concatenate([k * len(self.ranks) + s for k, s in enumerate(sets)]))
        return _Class(step, known, needed, sizes, members, np.array(prefix), templates)

    def lookup(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Positions of template words and their places in the vocabulary."""
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        hits = np.flatnonzero(self.vocabulary[at] == words.hashes)
        return hits, at[hits]

    def find(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """``(template, starts, ends, containment)`` of what each template matches."""
        hits, at = self.lookup(words)
        ranks = self.ranks[at]
        for c in self.classes:
            mine = c.words[ranks]
            yield from self._join(c, words, hits[mine], ranks[mine])

    def _join(self, c: _Class, words: Words, hits: np.ndarray, ranks: np.ndarray):
        # Blocks that hold a word of some template's prefix.
        rare = hits[np.isin(ranks, c.prefix[:, 0])]
        if not len(rare):
            return
        text = np.searchsorted(words.bounds, rare, "right") - 1
        first = words.bounds[text]
        nth = (rare - first) // c.step
        starts, one = np.unique(np.concatenate([first + nth * c.step, first + np.maximum(nth - 1, 0) * c.step]), return_index=True)
        ends = np.minimum(starts + 2 * c.step, words.bounds[np.concatenate([text, text])[one] + 1])
        # Their distinct template words, rarest first.
        inside, block = _ranges(np.searchsorted(hits, starts), np.searchsorted(hits, ends))
        n = len(self.ranks)
        pairs = np.unique(block * n + ranks[inside])
        block, rank = pairs // n, pairs % n
        begin = np.searchsorted(block, np.arange(len(starts) + 1))
        held = np.diff(begin)
        nth = np.arange(len(pairs)) - begin[block]
        # Join on the prefix, then the length and the positional filter.
        row, pair = _ranges(np.searchsorted(c.prefix[:, 0], rank), np.searchsorted(c.prefix[:, 0], rank, "right"))
        template, place = c.prefix[row, 1], c.prefix[row, 2]
        left = np.minimum(c.sizes[template] - place, held[block[pair]] - nth[pair])
        able = (held[block[pair]] >= c.needed[template]) & (left >= c.needed[template])
        candidates = np.unique(template[able] * len(starts) + block[pair[able]])
        template, block = candidates // len(starts), candidates % len(starts)
        # Compare the words that are left.
        word, of = _ranges(begin[block], begin[block + 1])
        keys = template[of] * n + rank[word]
        near = np.minimum(np.searchsorted(c.members, keys), len(c.members) - 1)
        shared = np.bincount(of[c.members[near] == keys], minlength=len(candidates))
        match = shared >= c.needed[template]
        for k, t in enumerate(c.templates):
            b = block[match & (template == k)]
            if self.is_phrase[t]:
                order = self.orders[t]
                places = np.unique(_ranges(starts[b], np.maximum(ends[b] - len(order) + 1, starts[b]))[0])
                for i, word in enumerate(order):
                    places = places[words.hashes[places + i] == word]
                yield t, places, places + len(order), np.ones(len(places))
            else:
                yield t, starts[b], ends[b], shared[match & (template == k)] / c.sizes[k]


def _counts(templates: Templates):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(templates.vocabulary), np.int64)
        for batch in batches:
            for _, data, offsets in byte_chunks(batch[0]):
                total += np.bincount(templates.lookup(Words(data, offsets))[1], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])
    return run


def find_licences(docs: DataFrame, notices: Mapping[str, str] = NOTICES, phrases: Mapping[str, str] = PHRASES,
                  threshold: float = 0.8, text: str = "text", found: str = "licences", n_words: str = "n_words") -> DataFrame:
    """``docs`` with what was found in each text (see ``FOUND``), by place and label, and its number of words.

    ``notices`` maps labels to texts, ``phrases`` texts to labels.
    """
    templates = Templates(notices, phrases, threshold)
    counts = np.zeros(len(templates.vocabulary), np.int64)
    for word, n in docs.select(text).mapInArrow(_counts(templates), "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    templates.order_by(counts)
    kept = [f for f in docs.schema.fields if f.name not in (found, n_words) or f.name == text]
    schema = T.StructType([*kept, T.StructField(found, T.ArrayType(FOUND, False)), T.StructField(n_words, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in byte_chunks(batch[text]):
                words = Words(data, offsets)
                parts = list(templates.find(words))
                template = np.concatenate([np.full(len(p[1]), p[0]) for p in parts] or [np.zeros(0, int)]).astype(int)
                start, end, share = (np.concatenate([p[k] for p in parts] or [np.zeros(0)]) for k in (1, 2, 3))
                order = np.lexsort((template, start))
                template, start, end, share = template[order], start[order].astype(int), end[order].astype(int), share[order]
                row = np.searchsorted(words.bounds, start, "right") - 1
                places = pa.StructArray.from_arrays([
                    pa.array([templates.labels[t] for t in template], pa.string()),
                    pa.array([templates.is_phrase[t] for t in template], pa.bool_()),
                    pa.array(start - words.bounds[row]), pa.array(end - words.bounds[row]), pa.array(share, pa.float64())],
                    fields=[pa.field(f.name, kind, False) for f, kind in zip(
                        FOUND, (pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.float64()))])
                n = len(words.counts)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32()), places)
                part = batch.slice(first, n)
                yield pa.RecordBatch.from_arrays([*[part[f.name] for f in kept], lists, pa.array(words.counts, pa.int64())], schema.names)

    return docs.mapInArrow(run, schema)
