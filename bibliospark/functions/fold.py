"""Text folding for name matching: lower case, accents removed, white space
collapsed. Built from Spark's translate() so it runs as one JVM expression."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from bibliospark.functions.text import _c, collapse_ws

# Latin letters with diacritics live in these code point ranges; each maps to
# the base letter of its canonical decomposition.
_ACCENTED_RANGES = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]


def _accent_table() -> tuple[str, str]:
    src, dst = [], []
    for lo, hi in _ACCENTED_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            if len(base) == 1 and base != ch:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def strip_accents(c) -> Column:
    """Replace accented Latin letters by their base letter ('ü' -> 'u'), also
    where the accent is a character of its own."""
    return F.regexp_replace(F.translate(_c(c), ACCENTED, UNACCENTED), r"\p{M}", "")


def fold(c) -> Column:
    """Lower case, accents removed, white space runs made one space, trimmed."""
    return collapse_ws(strip_accents(F.lower(_c(c))))
