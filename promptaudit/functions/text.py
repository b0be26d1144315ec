"""Unicode-aware text handling."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_extract_all, regexp_replace

WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
_WORD = r"\p{L}\p{N}_"
# Java lookbehind only steps by whole code points if the pattern has a literal above U+FFFF.
_WORD_BEHIND = _WORD + "\N{DESERET CAPITAL LETTER LONG I}"

_ESCAPES = {
    r"\d": r"\p{Nd}",
    r"\s": f"[{_SPACE}]",
    r"\S": f"[^{_SPACE}]",
    r"\w": f"[{_WORD_BEHIND}]",
    r"\b": f"(?:(?=[{_WORD}])(?<![{_WORD_BEHIND}])|(?![{_WORD}])(?<=[{_WORD_BEHIND}]))",
}


def unicode_regex(pattern: str) -> str:
    r"""Rewrite a Spark regex so `\d`, `\s`, `\S`, `\w`, `\b` and `(?i)` follow Python semantics.

    Java's Unicode mode is similar, but treats combining marks and joiners as word
    characters, so a zero-width joiner before a number would hide it from the PII scan.
    """
    return "(?u)" + re.sub(
        r"\\.", lambda match: _ESCAPES.get(match[0], match[0]), pattern
    )


def contains_match(text: Column, pattern: str) -> Column:
    return text.rlike(unicode_regex(pattern))


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Return an array of all non-overlapping matches, from left to right."""
    return regexp_extract_all(text, lit(unicode_regex(pattern)), group)


def replace_all(text: Column, pattern: str, replacement: str) -> Column:
    return regexp_replace(text, unicode_regex(pattern), replacement)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only removes U+0020."""
    return btrim(text, lit(WHITE_SPACE))
