"""Secrets in texts: known shapes by pattern, unknown ones by their entropy.

Three kinds have a known shape: a value assigned to a name such as ``password``
(``assign``), cloud access key ids (``access``) and long hexadecimal strings (``hex``).
Other secrets are found as ``entropy`` spans: in every long unbroken string, a window
slides over the runs of one character class and keeps the character counts up to date,
so each step costs the same whatever the window's width. Windows whose Shannon entropy
exceeds the class's threshold mark a secret, unless the string matches the allow-list of
harmless strings. What spans of known shape cover is left out of it; the rest is a secret of
its own, unless the allow-list matches it, as with the label in front of a key.

Positions count code points; ends are exclusive. Null and empty texts have no spans; a
very long text is scanned whole, in time proportional to its length.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from danmuflow.llm.textbytes import DIGITS, LETTERS, byte_chunks, char_class, runs

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = char_class(DIGITS + "abcdef")
STRING = char_class(DIGITS + LETTERS + LETTERS.upper() + "+/_=-")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX, MIN_STRING, WINDOW = 6, 20, 24, 20, 20

# Character classes, each with the entropy in bits that a window of 20 must exceed.
CLASSES = (
    (re.compile(r"[0-9a-fA-F]{20,}"), 3.0),
    (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.7),
)
# A word of ordinary length in one letter case or capitalised, or several written as one in camel case.
WORD = r"(?:[A-Z]{1,16}|[A-Z]?[a-z]{1,16}(?:[A-Z][a-z]{2,15})*)"
# Harmless strings: words joined by separators (also with a trailing number), UUIDs, dates and numbers.
ALLOWED = (
    rf"[/_=+-]*{WORD}(?:[/_=+-]+{WORD})*(?:[/_=+-]*[0-9]{{1,6}})?[/_=+-]*",
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
    r"[0-9/_=+-]+",
)

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


def high_entropy(text: str, threshold: float, width: int = WINDOW) -> list[tuple[int, int]]:
    """Maximal unions of the ``width``-character windows whose entropy exceeds ``threshold``."""
    counts: dict[str, int] = {}
    weigh = [0.0] + [n * math.log2(n) for n in range(1, width + 2)]
    total, found = 0.0, []
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        total += weigh[n + 1] - weigh[n]
        counts[c] = n + 1
        if i >= width:
            old = text[i - width]
            n = counts[old]
            total += weigh[n - 1] - weigh[n]
            counts[old] = n - 1
        if i >= width - 1 and math.log2(width) - total / width > threshold:
            start = i - width + 1
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((start, i + 1))
    return found


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ordered ``spans`` with those that overlap or touch made one."""
    joined: list[tuple[int, int]] = []
    for a, b in spans:
        if joined and a <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(b, joined[-1][1]))
        else:
            joined.append((a, b))
    return joined


def _outside(start: int, end: int, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a span that none of the joined spans ``known`` covers."""
    k = bisect_right(known, start, key=lambda span: span[1])
    while k < len(known) and known[k][0] < end:
        if start < known[k][0]:
            yield start, known[k][0]
        start, k = known[k][1], k + 1
    if start < end:
        yield start, end


def entropy_spans(text: str, allowed: re.Pattern) -> list[tuple[int, int]]:
    """Secret-like parts of one unbroken string."""
    if allowed.fullmatch(text):
        return []
    return _joined(sorted((m.start() + a, m.start() + b) for shape, threshold in CLASSES
                          for m in shape.finditer(text) for a, b in high_entropy(m[0], threshold)))


def _long_runs(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, size: int) -> dict[int, list[tuple[int, int]]]:
    """Runs of at least ``size`` bytes by text, relative to the text's start."""
    starts, ends = runs(data, offsets, table)
    long = ends - starts >= size
    out: dict[int, list[tuple[int, int]]] = {}
    for a, b in zip(starts[long].tolist(), ends[long].tolist()):
        row = int(np.searchsorted(offsets, a, "right")) - 1
        out.setdefault(row, []).append((a - int(offsets[row]), b - int(offsets[row])))
    return out


def _characters_before(data: np.ndarray) -> Callable[[int], int]:
    """Turns places in UTF-8 bytes into places in the text."""
    before = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])  # all bytes but a character's first look like 10xxxxxx
    return lambda place: int(before[place])


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets",
                 allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with an array of ``(kind, start, end)`` by start, in place of any column named ``spans``."""
    docs = docs.drop(spans)
    schema = T.StructType([*docs.schema.fields, T.StructField(spans, SPANS)])
    harmless = "|".join(f"(?:{x})" for x in allowed) or r"(?!)"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allow = re.compile(harmless)
        for batch in batches:
            found: list[list[tuple]] = []
            for first, data, offsets in byte_chunks(batch[text]):
                hexes = _long_runs(data, offsets, HEX, MIN_HEX)
                strings = _long_runs(data, offsets, STRING, MIN_STRING)
                for row in range(len(offsets) - 1):
                    raw = data[offsets[row]:offsets[row + 1]].tobytes()
                    value = raw.decode("utf-8", "replace")
                    at = int if len(raw) == len(value) else _characters_before(data[offsets[row]:offsets[row + 1]])
                    own = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(value)
                           if len(m[2]) >= MIN_ASSIGNED] if ":" in value or "=" in value else []
                    if "AKIA" in value:
                        own += [(m.start(), 1, m.end()) for m in ACCESS.finditer(value)
                                if len(m[0]) >= MIN_ACCESS]
                    own += [(at(a), 2, at(b)) for a, b in hexes.get(row, ())]
                    known = _joined(sorted((s, e) for s, _, e in own))
                    for a, b in strings.get(row, ()):
                        start = at(a)
                        for x, y in entropy_spans(raw[a:b].decode("ascii"), allow):
                            own += [(s, 3, e) for s, e in _outside(start + x, start + y, known)
                                    if (s, e) == (start + x, start + y) or not allow.fullmatch(value, s, e)]
                    found.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(own)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                                                     ("end", pa.int32())])))],
                [*batch.schema.names, spans])

    return docs.mapInArrow(scan, schema)


def redact(text: str, spans: str, mark: str = "[SECRET]"):
    """A column: the text with every secret replaced; overlapping secrets become one mark."""
    step = F.aggregate(
        F.col(spans),
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda acc, s: F.struct(
            F.when(s["end"] <= acc["at"], acc["done"])
            .when(s["start"] < acc["at"], acc["done"])
            .otherwise(F.concat(acc["done"], F.substring(F.col(text), acc["at"] + 1, s["start"] - acc["at"]),
                                F.lit(mark))).alias("done"),
            F.greatest(acc["at"], s["end"]).alias("at")))
    rest = F.substring(F.col(text), step["at"] + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(step["done"], rest)).otherwise(F.col(text))
