"""Chat records of any known layout as canonical turns, and turns as training text.

A record's fingerprint is a hash of its nested field paths without the types of its leaves.
It selects the declarative mapping that reads the record as ``(role, text)`` turns, so a table
may mix layouts. Mappings are plain data: an example record, from which the fingerprint is
taken, and an expression.

The template marks each turn as ``<|turn|>role<|text|>...<|end|>``. Inside roles and texts a
backslash is put into everything that looks like a mark, and one more into what already has
some, so any text, also one that holds marks, can be read back unchanged.

Defined results: null roles and texts are empty; a record of an unknown layout, broken JSON or
null has null turns; no turns give an empty text; a null in place of a list of turns is no turns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """How to read one layout; ``turns`` is an SQL expression over the variant ``record``."""

    example: str
    turns: str


def _list_layout(field: str, role: str, text: str) -> tuple[Layout, ...]:
    """A list of turns under ``field``."""
    read = (f"transform(variant_get(record, '$.{field}', 'array<struct<{role}: string, {text}: string>>'), "
            f"t -> struct(t.{role} as role, t.{text} as text))")
    return (Layout(f'{{"{field}": [{{"{role}": "", "{text}": ""}}]}}', read), Layout(f'{{"{field}": []}}', read))


def _pair_layout(*fields: tuple[str, str]) -> Layout:
    """One turn per field, empty ones left out except the last."""
    turn = "struct('{1}' as role, variant_get(record, '$.{0}', 'string') as text)"
    names = ", ".join(f'"{f}": ""' for f, _ in fields)
    return Layout(f"{{{names}}}", "array(" + ", ".join(turn.format(*f) for f in fields) + ")")


_TASK = "variant_get(record, '$.instruction', 'string')"
_WITH_INPUT = (f"array(struct('user' as role, concat_ws('\\n\\n', {_TASK}, "
               "nullif(variant_get(record, '$.input', 'string'), '')) as text), "
               "struct('assistant' as role, variant_get(record, '$.output', 'string') as text))")

LAYOUTS: tuple[Layout, ...] = (
    *_list_layout("messages", "role", "content"),
    *_list_layout("conversations", "from", "value"),
    *_list_layout("turns", "role", "text"),
    _pair_layout(("prompt", "user"), ("completion", "assistant")),
    _pair_layout(("prompt", "user"), ("response", "assistant")),
    _pair_layout(("question", "user"), ("answer", "assistant")),
    _pair_layout(("system", "system"), ("prompt", "user"), ("response", "assistant")),
    _pair_layout(("instruction", "user"), ("output", "assistant")),
    Layout('{"instruction": "", "input": "", "output": ""}', _WITH_INPUT),
)
# Names of the speakers in published layouts, and the role that each stands for.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(record: Column) -> Column:
    """Hash of a variant's nested field paths; the types of the leaves don't count."""
    shape = F.regexp_replace(F.schema_of_variant(record), r"(: |<)(?!OBJECT|ARRAY)[A-Z]+(\([0-9, ]*\))?", "$1")
    return F.xxhash64(shape)


def canonical_turns(records: DataFrame, record: str = "record", turns: str = "turns",
                    layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``records`` with ``turns``, read from a variant or JSON string column ``record``."""
    columns = [c for c in records.columns if c not in (record, turns)]
    value = F.col(record) if records.schema[record].dataType.typeName() == "variant" else F.try_parse_json(record)
    chosen = F.coalesce(*[F.when(F.col("_print") == fingerprint(F.parse_json(F.lit(x.example))), F.expr(x.turns))
                          for x in layouts])
    named = records.select(F.struct(F.lit(0).alias("_"), *columns).alias("_row"), value.alias("record"))
    read = named.withColumn("_print", fingerprint(F.col("record"))).select("_row", chosen.alias("_turns"))
    known = "map(" + ", ".join(f"'{a}', '{b}'" for a, b in ROLES.items()) + ")"
    clean = F.expr(f"transform(_turns, t -> struct(coalesce({known}[t.role], t.role, '') as role, "
                   "coalesce(t.text, '') as text))")
    return read.select(*[F.col("_row")[c].alias(c) for c in columns], clean.alias(turns))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_turns(records: DataFrame, turns: str = "turns", learned: str = "assistant") -> DataFrame:
    """``records`` with ``formatted`` and ``loss_mask``, the spans of it (code points, end exclusive)
    that hold the texts of the role ``learned``."""
    pieces = F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == learned).alias("learned")))
    laid = records.drop("formatted", "loss_mask").withColumn("_pieces", pieces)
    whole = F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    empty = F.array().cast("array<struct<start: int, end: int>>")

    def add(acc: Column, p: Column) -> Column:
        start = acc["at"] + F.length(p["head"])
        end = start + F.length(p["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"),
                        F.when(p["learned"], F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    spans = F.aggregate("_pieces", F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda acc: acc["spans"])
    return laid.withColumns({"formatted": whole, "loss_mask": spans}).drop("_pieces")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, exactly as they went in."""
    parts = F.filter(F.split(formatted, r"<\|turn\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.regexp_extract(p, r"(?s)<\|text\|>(.*)<\|end\|>$", 1)).alias("text")))


def read_learned(formatted: Column, mask: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(mask, lambda m: unescape(
        F.substring(formatted, m["start"] + 1, m["end"] - m["start"]))), "")
