"""Whitespace tokenisation that matches Python's ``str.split()`` with no argument."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters that are not white space. White space is every Unicode
# white-space character ((?U) makes \s Unicode-aware) plus the separators U+001C to U+001F, which
# Python also splits on. Matching tokens, rather than splitting, yields no empty tokens.
TOKEN_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


def tokens(text: Column | str) -> Column:
    """The tokens of ``text`` in order, as an array; NULL text gives NULL, empty text ``[]``."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
