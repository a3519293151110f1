"""Text cleaning as Spark column expressions.

Every function maps a string ``Column`` to a string ``Column`` and runs inside
whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the ASCII separators U+001C-U+001F, which is the set
# that Python's ``str.strip`` removes.
_SPACE = r"[\s\x{1C}-\x{1F}]"
_TRIM_PATTERN = rf"(?U)^{_SPACE}+|{_SPACE}+$"

# Tokens that mean "no value" in a cell, compared exactly.
MISSING_TOKENS = ("None", "nan")


@functools.lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Pairs (precomposed character, base character) of the Basic Multilingual Plane.

    A character maps to what remains of its canonical decomposition (NFD) once
    the non-spacing marks are removed, when that is one character.  Characters
    that decompose into several base characters (Hangul syllables) are kept.
    """
    src, dst = [], []
    for cp in range(0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def trim_space(c: Column) -> Column:
    """Removes leading and trailing white space of any kind (tabs, no-break spaces)."""
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def strip_accents(c: Column) -> Column:
    """Decomposes accented letters and drops combining marks: ``Déficit`` -> ``Deficit``, ``ñ`` -> ``n``."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(c, src, dst), r"\p{Mn}", "")


def strip_special_chars(c: Column) -> Column:
    """Keeps Unicode letters and digits, space, ``_`` and ``-``."""
    return F.regexp_replace(c, r"[^\p{L}\p{N} _-]", "")


def clean_text(c: Column) -> Column:
    """Cleans a free-text cell for matching.

    Null, or exactly ``None`` / ``nan``, gives null.  Otherwise accents and
    special characters are removed, the text is lower-cased and trimmed, and an
    empty result is null.  Inner spaces are kept as they are.
    """
    cleaned = F.trim(F.lower(strip_special_chars(strip_accents(c))))
    return F.when(c.isNull() | c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(
        F.nullif(cleaned, F.lit(""))
    )


def slugify(c: Column) -> Column:
    """Turns a label into a slug.

    Trims white space, lower-cases, turns each space into ``_``, folds only
    ``á é í ó ú`` and deletes ``- . ( )``.  Other characters, ``ñ`` included,
    stay.
    """
    return F.translate(F.lower(trim_space(c)), " áéíóú-.()", "_aeiou")
