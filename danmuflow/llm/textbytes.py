"""Text columns as UTF-8 byte arrays: chunking, runs of a character class, words and
rolling hashes, all vectorised over many documents at once.

A word is a maximal run of ASCII letters, digits and non-ASCII characters; the bytes
of a multi-byte character are all above 0x7F, so working on bytes cuts words exactly
where working on characters would. Letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
LOWER_CODES = CODES[_LOWER]


def char_class(chars: str, non_ascii: bool = False) -> np.ndarray:
    """A 256-entry table that is true for the bytes of the given ASCII characters."""
    table = np.zeros(256, bool)
    table[list(chars.encode("ascii"))] = True
    table[128:] = non_ascii
    return table


DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
WORD = char_class(DIGITS + LETTERS + LETTERS.upper(), non_ascii=True)


def byte_chunks(column: pa.Array, max_bytes: int = 1 << 18, max_rows: int = 1 << 30) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for successive rows, at most ``max_rows`` of about ``max_bytes`` in all.

    Row ``first + i`` is ``bytes[offsets[i]:offsets[i + 1]]``; nulls are empty. A longer
    text is a chunk by itself, so memory follows the longest text, not the batch.
    """
    col = column.cast(pa.binary()).cast(pa.large_binary()).fill_null(b"")
    _, bounds, values = col.buffers()
    rows = len(col)
    if not rows:
        return
    bounds = np.frombuffer(bounds, np.int64)[col.offset:col.offset + rows + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = min(max(first + 1, int(np.searchsorted(bounds, bounds[first] + max_bytes, "right")) - 1), first + max_rows)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def runs(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of a character class; none crosses a text's end."""
    inside = table[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    if len(data):
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        after[offsets[1:][offsets[1:] > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    if len(_POWERS[0]) < n:
        size = max(1 << (n - 1).bit_length(), 1 << 18) + 1
        for k, base in enumerate((_STEP, pow(_STEP, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS


class RollingHash:
    """Hashes of any byte span from one pass over the bytes; equal spans have equal hashes."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = CODES) -> None:
        self._powers = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * self._powers[0][:len(data)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._powers[1][starts])


class Words:
    """The words of a chunk: where each starts and ends, its hash, and each text's range."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data = data
        self.starts, self.ends = runs(data, offsets, WORD)
        self.hashes = RollingHash(data, LOWER_CODES).spans(self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all runs of ``k`` words inside one text."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = self.hashes[:n].copy()
        for j in range(1, k):
            total *= np.uint64(_STEP)
            total += self.hashes[j:j + n]
        last = np.repeat(self.bounds[1:], self.counts)[:n]
        at = np.flatnonzero(np.arange(n) + k <= last)
        return at, mix(total[at])

    def texts(self, first: int, last: int) -> list[str]:
        """The lower-cased words from ``first`` up to ``last``."""
        return [self.data[a:b].tobytes().lower().decode("utf-8", "replace")
                for a, b in zip(self.starts[first:last], self.ends[first:last])]
