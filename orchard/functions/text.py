"""Word splitting that matches Python's ``str.split()`` with no arguments.

A word is a maximal run of characters that are not whitespace.  Whitespace is
the set Python's ``str.split()`` splits on: U+0009-000D, U+001C-001F, U+0020,
U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and
U+3000.  U+200B (zero-width space) and U+FEFF are *not* whitespace.  Java's
``\\s`` (and ``(?U)\\s``) cover a different set, so the class is spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.split() whitespace code points, as a Java/RE2 character class.
WHITESPACE_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# One word: a maximal run of non-whitespace characters.
WORD_PATTERN = "[^" + WHITESPACE_CLASS + "]+"


def words(text: Column | str) -> Column:
    """ARRAY<STRING> of the words of ``text`` in order; [] for blank text, null
    for null text.  Case and punctuation are kept."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0)
