"""Dictionary segmentation of one text: the per-row helper behind ``tokenize``.

At each position the longest lexicon word starting there wins; without one, a run
of ASCII letters and digits is one token, and any other character is a token by
itself. Unicode white space separates tokens and never belongs to one.
"""

from __future__ import annotations

# The Unicode White_Space property: tab to carriage return, space, next line,
# no-break space, ogham space, the en quad to hair space block, line and paragraph
# separators, narrow no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = frozenset(
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
ASCII_ALNUM = frozenset("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


def build_index(words) -> dict[str, tuple[frozenset, tuple[int, ...]]]:
    """First character -> (words starting with it, their lengths longest first).

    Words holding white space can never match and are left out.
    """
    by_first: dict[str, set] = {}
    for w in words:
        if not w or any(c in WHITE_SPACE for c in w):
            continue
        by_first.setdefault(w[0], set()).add(w)
    return {c: (frozenset(ws), tuple(sorted({len(w) for w in ws}, reverse=True))) for c, ws in by_first.items()}


def segment(text: str | None, index: dict) -> list[str]:
    """Tokens of ``text`` in order; empty and blank texts give none."""
    if not text:
        return []
    out = []
    i, n = 0, len(text)
    while i < n:
        c = text[i]
        if c in WHITE_SPACE:
            i += 1
            continue
        entry = index.get(c)
        if entry is not None:
            words, lengths = entry
            hit = 0
            for length in lengths:
                if length <= n - i and text[i:i + length] in words:
                    hit = length
                    break
            if hit:
                out.append(text[i:i + hit])
                i += hit
                continue
        if c in ASCII_ALNUM:
            j = i + 1
            while j < n and text[j] in ASCII_ALNUM:
                j += 1
            out.append(text[i:j])
            i = j
            continue
        out.append(c)
        i += 1
    return out
