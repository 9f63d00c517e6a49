"""Exact byte-pair encoding by dynamic programming over prefixes.

The last token of an encoded prefix is unique, so encoding a word means finding, for each
prefix in turn, the one vocabulary entry that ends there and may stand after the last
token of what comes before it. An automaton over the vocabulary lists the entries ending
at each position; a pair test replays in which order merges would reach the boundary
between two tokens and rejects the pair if a merge would cross it. Following the stored
tokens back from the end of the word emits its ids.

The vocabulary file is a ``tokenizers`` JSON of a lower-casing BPE model with word ends;
its path is an argument. White space is dropped. Encoded chunks of text are remembered in
a cache of bounded size. Null and empty texts encode to no ids and decode to the empty text.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WORD_END = "</w>"
_END = "￿"  # stands for the word end; never a byte's letter
_NEVER = 1 << 60
CACHED_CHUNKS, CACHED_PAIRS, CACHED_LENGTH = 150_000, 150_000, 64
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# Separators that str.split() takes for white space although Unicode does not.
NOT_SPACE = regex.compile(r"[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class Encoder:
    """One vocabulary, ready to encode and decode."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        mark = lambda token: token[:-len(WORD_END)] + _END if token.endswith(WORD_END) and token != WORD_END else token
        self.names = {i: token for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names |= {i: token for token, i in self.special.items()}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._letters = dict(enumerate(byte_letters()))
        self._merges: dict[tuple[int, int], int] = {}
        # For each merged token its two parts and the rank of the merge that joins them.
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            self._merges[left, right] = rank
            self._parts.setdefault(whole, (left, right, rank))
        self._automaton = ahocorasick.Automaton()
        for token, i in vocab.items():
            if i not in self._parts or self._may_meet(*self._parts[i]):
                self._automaton.add_word(mark(token), (i, len(mark(token))))
        self._automaton.make_automaton()
        self._pairs: dict[tuple[int, int], bool] = {}
        self._words: dict[str, tuple[int, ...]] = {}
        self._cache: dict[str, tuple[int, ...]] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """A token's outer parts from the smallest up, each with the rank of the merge that ends it."""
        out = [(token, _NEVER)]
        while part := self._parts.get(token):
            token = part[side]
            out.append((token, part[2]))
        return out[::-1]

    def _may_meet(self, left: int, right: int, before: int = _NEVER) -> bool:
        """Whether no merge crosses the boundary between two tokens earlier than rank ``before``."""
        xs, ys = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = xs[i], ys[j]
            rank = self._merges.get((x, y), _NEVER)
            # Of equal merges the leftmost goes first: one inside the left token wins, one inside the right loses.
            if rank < before and rank < x_ends and rank <= y_ends:
                return False
            if x_ends == y_ends == _NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _word(self, word: str) -> tuple[int, ...]:
        """Ids of one word, given as byte letters."""
        word += _END
        last, back = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        meets, pairs = self._pairs.get, self._pairs
        for end, (token, size) in self._automaton.iter(word):
            end += 1
            if last[end] >= 0:
                continue
            start = end - size
            if start:
                before = last[start]
                fits = meets((before, token))
                if fits is None:
                    if len(pairs) >= CACHED_PAIRS:
                        pairs.clear()
                    fits = pairs[before, token] = self._may_meet(before, token)
                if not fits:
                    continue
            last[end], back[end] = token, start
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at = back[at]
        return tuple(ids[::-1])

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        """Ids of a text without white space, special tokens included."""
        if not any(token in chunk for token in self.special):
            return self._plain(chunk)
        return tuple(chain.from_iterable(
            (self.special[part],) if part in self.special else self._plain(part)
            for part in self._special.split(chunk)))

    def _plain(self, chunk: str) -> tuple[int, ...]:
        if chunk.isascii():
            plain = chunk.lower()
        else:  # each letter is lower-cased by itself, so a final sigma stays a plain one
            plain = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        ids: tuple[int, ...] = ()
        for piece in (plain,) if plain.isascii() and plain.isalpha() else PIECES.findall(plain):
            own = self._words.get(piece)
            if own is None:
                if len(self._words) >= CACHED_CHUNKS:
                    self._words.clear()
                own = self._word(piece.encode("utf-8", "replace").decode("latin-1").translate(self._letters))
                if len(piece) <= CACHED_LENGTH:
                    self._words[piece] = own
            ids = ids + own if ids else own
        return ids

    def encode(self, text: str) -> list[int]:
        cache = self._cache
        chunks = regex.split(r"\p{White_Space}+", text) if NOT_SPACE.search(text) else text.split()
        out = []
        for chunk in chunks:
            ids = cache.get(chunk)
            if ids is None:
                ids = self._chunk(chunk)
                if len(chunk) <= CACHED_LENGTH:
                    if len(cache) >= CACHED_CHUNKS:
                        cache.clear()
                    cache[chunk] = ids
            out.append(ids)
        return list(chain.from_iterable(out))

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by spaces, as the vocabulary names no decoder."""
        return " ".join(map(self.names.__getitem__, ids))


def ship_file(spark: SparkSession, path: str) -> str:
    """Sends a file to every executor; returns its name there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids",
                 decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text and, if named, the text decoded from them.

    The new columns replace columns of the same names.
    """
    added = [ids] + ([decoded] if decoded else [])
    docs = docs.drop(*[c for c in added if c != text])
    kept = [f for f in docs.schema.fields if f.name not in added]
    types = {ids: T.ArrayType(T.IntegerType(), False), decoded: T.StringType()}
    schema = T.StructType([*kept, *[T.StructField(c, types[c]) for c in added]])
    name = ship_file(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(SparkFiles.get(name))  # one per task, so that idle workers hold no vocabulary
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                codes = [encoder.encode(t or "") for t in part[text].to_pylist()]
                new = [pa.array(codes, pa.list_(pa.int32()))]
                if decoded:
                    new.append(pa.array(map(encoder.decode, codes), pa.string()))
                yield pa.RecordBatch.from_arrays([*[part[f.name] for f in kept], *new], schema.names)

    return docs.mapInArrow(run, schema)
