"""Links between the tokens that two tokenizers make of the same text.

Which bytes each token covers is a sparse matrix of tokens by bytes, one for each tokenizer (A and B).
The product of A's with the transpose of B's says how many bytes any two tokens share. Where no pair
reaches across a byte, both tokenizers end a token there, and the tokens between two such places form a
group. Two more matrices say how often each token id occurs in each group; their product counts, for
every pair of ids in a text, the pairs of tokens that share a group. The matrices are kept in compressed
rows and multiplied row by row.

``link_counts`` then tells in how many texts each pair of ids is linked, and ``weigh_links`` sets every
text's links against that. The most frequent pairs, a fixed number of them, are sent to all tasks; the
others are joined by a shuffle, in which no pair is frequent.

A is a byte-level BPE vocabulary (a ``tokenizers`` JSON), whose texts begin with a space that is put before
them; B a ``sentencepiece`` model that puts one there itself. Special tokens in texts are plain text.

Defined results: a text has no tokens, and so no groups or links, if it is null or empty or if the tokens
of A or B don't spell it out byte by byte. Very long texts are read whole. Rows are judged one by one,
whatever their ids; new columns replace columns of the same names; an empty table gives an empty result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from danmuflow.llm.bpe import byte_letters, ship_file
from danmuflow.llm.storage import stored

# How byte-level vocabularies of this kind cut a text before they merge bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 20  # bytes of text whose matrices are in memory at a time, or one longer text
TERMS = 1 << 22  # products added up at a time
FREQUENT = 1 << 19  # pairs of ids sent to all tasks


def _ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of these sizes put end to end: the range of each entry, and its place in the range."""
    of = np.repeat(np.arange(len(sizes)), sizes)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _add_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's values."""
    if len(keys) and (keys[1:] < keys[:-1]).any():
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(values, first) if len(first) else values


@dataclass
class Csr:
    """A sparse matrix in compressed rows: row i has ``values[starts[i]:starts[i + 1]]`` in ``columns`` of the same range."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]) -> Csr:
        """Counts how often each (row, column) is named."""
        keys, values = _add_up(rows * shape[1] + columns, np.ones(len(rows), np.int64))
        return cls(np.searchsorted(keys // shape[1], np.arange(shape[0] + 1)), keys % shape[1], values, shape[1])

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def __matmul__(self, other: Csr) -> Csr:
        """Every row is the sum of the other matrix's rows named by its columns, each times the value there."""
        sizes = np.diff(other.starts)[self.columns]
        done = np.concatenate([[0], np.cumsum(sizes)])[self.starts]
        counts, columns, values, row = [np.zeros(1, np.int64)], [], [], 0
        while row < len(self.starts) - 1:  # some rows at a time, one at least
            last = max(row + 1, int(np.searchsorted(done, done[row] + TERMS, "right")) - 1)
            mine = slice(self.starts[row], self.starts[last])
            of, nth = _ranges(sizes[mine])
            at = other.starts[self.columns[mine]][of] + nth
            rows = np.repeat(np.arange(last - row), np.diff(self.starts[row:last + 1]))[of]
            keys, sums = _add_up(rows * other.width + other.columns[at], self.values[mine][of] * other.values[at])
            counts.append(np.bincount(keys // other.width, minlength=last - row))
            columns.append(keys % other.width)
            values.append(sums)
            row = last
        none = [np.zeros(0, np.int64)]
        return Csr(np.cumsum(np.concatenate(counts)), np.concatenate(columns or none), np.concatenate(values or none), other.width)


def covered_bytes(ends: np.ndarray) -> Csr:
    """Tokens by bytes, for tokens that follow each other without gaps."""
    n = int(ends[-1]) if len(ends) else 0
    return Csr(np.concatenate([[0], ends]), np.arange(n), np.ones(n, np.int64), n)


def covering_tokens(ends: np.ndarray) -> Csr:
    """Bytes by tokens: the transpose of ``covered_bytes``."""
    n = int(ends[-1]) if len(ends) else 0
    return Csr(np.arange(n + 1), np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)), np.ones(n, np.int64), len(ends))


def groups_of(overlaps: Csr) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of A and of B, numbered from 0 in the order of the text."""
    a, b = overlaps.rows(), overlaps.columns
    group = np.cumsum((np.diff(a, prepend=-1) > 0) & (np.diff(b, prepend=-1) > 0)) - 1
    of_b = np.zeros(overlaps.width, np.int64)
    of_b[b] = group
    return group[overlaps.starts[:-1]], of_b


class Tokenizers:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, byte_bpe: str, piece_bpe: str) -> None:
        with open(byte_bpe, encoding="utf-8") as f:
            spec = json.load(f)
        byte, special = {c: b for b, c in enumerate(byte_letters())}, {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("A", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_bpe)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in ((i, self.b.id_to_piece(i)) for i in range(self.b.vocab_size()))]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        # Every id as text, followed by each mark that may come after it.
        self.names = [f"{i}{mark}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in ",|;"]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of A and of B, none if either differs from the text."""
        if not text:
            return [], []
        spaced = " " + text
        a, b, whole = self.a.encode_ordinary(spaced), self.b.encode(text), spaced.encode()
        same = all(b"".join(map(table.__getitem__, ids)) == whole for table, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        return (a, b) if same else ([], [])

    def align(self, texts: list[str | None]) -> dict[str, list | np.ndarray]:
        """The columns that ``align_tokens`` adds, for some texts."""
        coded = [self.encode(text) for text in texts]
        counts = [np.array([len(ids[side]) for ids in coded], np.int64) for side in (0, 1)]
        a, b = (np.concatenate([np.zeros(0, np.int64), *[np.asarray(ids[side], np.int64) for ids in coded]]) for side in (0, 1))
        text_a, text_b = (np.repeat(np.arange(len(texts)), n) for n in counts)
        overlaps = covered_bytes(np.cumsum(self.sizes_a[a])) @ covering_tokens(np.cumsum(self.sizes_b[b]))
        group_a, group_b = groups_of(overlaps)
        n_groups = int(group_a[-1]) + 1 if len(a) else 0

        # Rows of the left matrix are the texts' ids of A; groups belong to one text, so links do too.
        rows, row = np.unique(text_a * len(self.bytes_a) + a, return_inverse=True)
        links = Csr.of(row, group_a, (len(rows), max(n_groups, 1))) @ Csr.of(group_b, b, (max(n_groups, 1), len(self.bytes_b)))
        text = rows[links.rows()] // len(self.bytes_a)
        pairs = rows[links.rows()] % len(self.bytes_a) * len(self.bytes_b) + links.columns
        cuts = np.searchsorted(text, np.arange(len(texts) + 1))

        # A's and B's ids in turn, group by group.
        first_a, first_b = (np.searchsorted(g, np.arange(n_groups + 1)) for g in (group_a, group_b))
        said = np.empty(len(a) + len(b), np.int64)
        for ids, group, others, mark in ((a, group_a, first_b, 1), (b, group_b, first_a[1:], 2)):
            last = np.diff(group, append=-1) != 0
            said[np.arange(len(ids)) + others[group]] = ids * 3 + last * mark
        ends = np.cumsum(counts[0] + counts[1])
        name = self.names.__getitem__
        return {
            "n_a": counts[0], "n_b": counts[1],
            "n_groups": np.bincount(text_a[first_a[:-1]], minlength=len(texts)),
            "n_overlaps": np.bincount(text_a[overlaps.rows()], minlength=len(texts)),
            "groups": ["".join(map(name, said[start:end].tolist()))[:-1] for start, end in zip([0, *ends], ends)],
            "pairs": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(pairs, pa.int64())),
            "links": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(links.values, pa.int32())),
        }


ALIGNED = T.StructType([
    T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType()), T.StructField("n_groups", T.LongType()),
    T.StructField("n_overlaps", T.LongType()),  # pairs of tokens that share bytes
    T.StructField("groups", T.StringType()),  # a1,a2|b1;a3|b2,b3
    T.StructField("pairs", T.ArrayType(T.LongType(), False)),  # id of A times the size of B's vocabulary plus id of B
    T.StructField("links", T.ArrayType(T.IntegerType(), False)),  # for each pair, the token pairs that share a group
])


@lru_cache(maxsize=1)
def _tokenizers(*names: str) -> Tokenizers:
    return Tokenizers(*map(SparkFiles.get, names))


def align_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: str, text: str = "text") -> DataFrame:
    """``docs`` without the text but with the columns of ``ALIGNED`` about it."""
    names = [ship_file(docs.sparkSession, path) for path in (byte_bpe, piece_bpe)]
    kept = [f for f in docs.schema.fields if f.name not in {text, *ALIGNED.names}]
    schema = T.StructType([*kept, *ALIGNED.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*names)
        for batch in batches:
            sizes = np.cumsum([len(t or "") for t in batch[text].to_pylist()])
            start = 0
            while start < batch.num_rows:
                before = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, before + CHUNK, "right")))
                part = batch.slice(start, end - start)
                new = tokenizers.align(part[text].to_pylist())
                yield pa.RecordBatch.from_arrays([*[part[f.name] for f in kept], *[
                    c if isinstance(c, pa.Array) else pa.array(c) for c in new.values()]], schema.names)
                start = end

    return docs.mapInArrow(run, schema)


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The entries of all lists, and the row that each is in."""
    sizes = np.diff(column.offsets.to_numpy())
    return column.flatten().to_numpy(), np.repeat(np.arange(len(column)), sizes)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, n)``: how many texts link each pair of ids. Counted within tasks before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(_flat(batch[0])[0], return_counts=True)], ["pair", "n"])

    return aligned.select("pairs").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def weigh_links(aligned: DataFrame, pieces: int, best: str = "n_best", total: str = "count_sum") -> DataFrame:
    """``aligned`` with two sums over each text's links: of those whose pair is in as many texts as any pair
    with the same id of A, and of the numbers of texts themselves.

    ``pieces`` is the size of B's vocabulary. ``aligned`` should be a written table, as it is read twice.
    """
    counts = link_counts(aligned).withColumn("a", F.floor(F.col("pair") / pieces))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))  # one row per id of A at most
    counts = stored(counts.join(F.broadcast(highest), "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "pair-counts")
    # Powers of 2 ** (1 / 8) are fine enough to cut the frequent pairs off near their number.
    level = F.floor(F.log2("n") * 8).cast("int")
    room, cut = FREQUENT, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            cut = row["level"] + 1
            break
    frequent = counts.where(level >= cut).toArrow().sort_by("pair")
    known = aligned.sparkSession.sparkContext.broadcast([frequent[c].to_numpy() for c in ("pair", "n", "best")])
    kept = [f for f in aligned.schema.fields if f.name not in ("pairs", "links", best, total)]
    added = "best bigint, total bigint, rare array<struct<pair: bigint, links: int>>"
    schema = T.StructType([*kept, *T._parse_datatype_string(added).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, is_best = known.value
        for batch in batches:
            pair, row = _flat(batch["pairs"])
            links = batch["links"].flatten().to_numpy().astype(np.int64)
            at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            here = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            for out, weight in zip(sums, (is_best, n)):
                np.add.at(out, row[here], weight[at[here]] * links[here])
            rare = pa.StructArray.from_arrays([pa.array(pair[~here]), pa.array(links[~here], pa.int32())], ["pair", "links"])
            cuts = np.searchsorted(row[~here], np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([*[batch[f.name] for f in kept], *map(pa.array, sums),
                                              pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rare)], schema.names)

    rows = stored(aligned.mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id()), "weighed-texts")
    rest = (rows.select("_row", F.inline("rare")).join(counts.where(level < cut), "pair").groupBy("_row")
            .agg(F.sum(F.col("links") * F.col("best").cast("long")).alias("_best"), F.sum(F.col("links") * F.col("n")).alias("_total")))
    return rows.join(rest, "_row", "left").select(
        *[f.name for f in kept], (F.col("best") + F.coalesce("_best", F.lit(0))).alias(best),
        (F.col("total") + F.coalesce("_total", F.lit(0))).alias(total))
