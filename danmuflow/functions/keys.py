"""Storage keys: the title key linking catalog and comments, and the insert key of
the comment store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept in a title key: Unicode letters, Unicode numbers and underscore.
# Java's \w and \W disagree with Unicode on many code points, so the classes are
# spelled out.
NOT_KEY_CHAR = r"[^\p{L}\p{N}_]"

# The insert key compares the first 255 code points of a comment.
CONTENT_PREFIX_LEN = 255

STORE_KEY = ["title_key", "episode", "time_offset", "create_time", "prefix"]


def title_key(title: Column | str) -> Column:
    """Spaces become underscores, then every character that is not a letter,
    number or underscore is dropped. Different titles may share a key."""
    col = F.col(title) if isinstance(title, str) else title
    return F.regexp_replace(F.replace(col, F.lit(" "), F.lit("_")), NOT_KEY_CHAR, "")


def content_prefix(content: Column | str = "content") -> Column:
    """First 255 code points of a comment, the text part of the insert key."""
    col = F.col(content) if isinstance(content, str) else content
    return F.substring(col, 1, CONTENT_PREFIX_LEN)


def with_store_key(df, content: str = "content"):
    """Adds the ``prefix`` column so that ``STORE_KEY`` names the insert key."""
    return df.withColumn("prefix", content_prefix(content))


# Letters with a single upper-case letter, and those letters: all but a few like the German sharp s.
_LETTERS = [chr(c) for c in range(0x110000) if len(chr(c).upper()) == 1 and chr(c).upper() != chr(c)]
SMALL, CAPITAL = "".join(_LETTERS), "".join(c.upper() for c in _LETTERS)


def folded(text: Column | str) -> Column:
    """The text in capitals, letter by letter, to compare texts without regard to case. Accents, width
    and white space still count."""
    return F.translate(text, SMALL, CAPITAL)
