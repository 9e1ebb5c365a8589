"""Business-code comparison.

ERP codes compare equal when they differ only in case, accents or trailing
spaces ('a3 ' matches 'A3').  Every join, anti-join, de-duplication and
uniqueness check on a code goes through :func:`code_key`, which spells the
code in one way: two codes are equal exactly when their keys are.  The key is
an ordinary string, made once for each row, so large joins and groupings sort
and hash plain values.  A collated column would be collated again at every
comparison of a sort.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scripts with case or accents: Latin, Greek, Cyrillic, Armenian and full-width forms.
_SCRIPTS = [range(0x01, 0x0590), range(0x1E00, 0x2010), range(0xFF01, 0xFF5F)]
# Letters with a stroke have no decomposition; short i is a letter of its own.
_STROKES = {"\u00f0": "d", "\u0111": "d", "\u0127": "h", "\u0142": "l", "\u00f8": "o"}
_OWN_LETTERS = {"\u0439"}
_TWO_LETTERS = {"\u00df": "ss", "\u00e6": "ae", "\u0153": "oe"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _plain(char: str) -> str:
    """A lower-case character without its accents; nothing for accents and control characters."""
    if char in _OWN_LETTERS or char in "\t\n\v\f\r\x85":
        return char
    parts = unicodedata.normalize("NFKD", _STROKES.get(char, char))
    if len(parts) > 1 and parts[0] == " ":  # an accent that stands alone
        return char
    return "".join(p for p in parts if unicodedata.category(p) not in ("Mn", "Me", "Cc", "Cf")).casefold()


@cache
def _accents() -> tuple[str, str]:
    """Characters to replace and, in the same order, what replaces them;
    those without a counterpart come last and are dropped."""
    changed = {c: _plain(c) for c in (chr(i) for r in _SCRIPTS for i in r) if c == c.lower() and _plain(c) != c}
    single = {c: p for c, p in changed.items() if len(p) == 1}
    return "".join(single) + "".join(c for c, p in changed.items() if not p), "".join(single.values())


def code_key(c) -> Column:
    """The code in one spelling: equal when case, accents and trailing
    spaces differ."""
    lower = F.lower(F.rtrim(_col(c)))
    plain = F.translate(lower, *_accents())
    for letter, two in _TWO_LETTERS.items():
        plain = F.replace(plain, F.lit(letter), F.lit(two))
    return F.when(lower.rlike("[^ -~]"), plain).otherwise(lower)


def clean_code(c) -> Column:
    """Display spelling of a code: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(_col(c)))


def is_blank(c) -> Column:
    """True for null, empty and all-space strings."""
    c = _col(c)
    return c.isNull() | (F.rtrim(c) == F.lit(""))
