"""Text column expressions: fixed-width chunking, term extraction, accents.

All of these are built-in Spark SQL expressions, so they run inside whole-stage
code generation with no Python worker involved.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_WIDTH = 3072


def chunk_pieces(text: Column | str, width: int = CHUNK_WIDTH) -> Column:
    """Array of the ``width``-code-point pieces of ``text``; empty for null or ''.

    Spark's ``length`` and ``substring`` count code points, so emoji and
    accented letters count as one character each.
    """
    t = F.col(text) if isinstance(text, str) else text
    n = F.ceil(F.length(t) / F.lit(width)).cast("int")
    return F.when(
        F.length(t) > 0,
        F.transform(F.sequence(F.lit(0), n - 1), lambda i: _piece(t, i, width)),
    ).otherwise(F.array().cast("array<string>"))


def _piece(t: Column, i: Column, width: int) -> Column:
    # substring(str, pos, len) with a column position: pos = i*width + 1
    return F.substring(t, i * F.lit(width) + F.lit(1), F.lit(width))


@lru_cache(maxsize=1)
def _accent_map() -> tuple[str, str]:
    """Letters that decompose to one base letter plus combining marks.

    Built by rule from Unicode decomposition over the Latin blocks
    (U+00C0..U+024F and U+1E00..U+1EFF), both cases.
    """
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch)
                       if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(c: Column) -> Column:
    """Decompose accented Latin letters and drop combining marks."""
    src, dst = _accent_map()
    return F.regexp_replace(F.translate(c, src, dst), r"\p{M}+", "")


# Unicode word characters: letters, digits, underscore.
WORD = r"[\p{L}\p{N}_]"


def word_terms(c: Column, min_len: int = 2) -> Column:
    """Lower-cased, accent-free maximal runs of ``min_len``+ word characters."""
    norm = strip_accents(F.lower(c))
    return F.regexp_extract_all(norm, F.lit(WORD + "{%d,}" % min_len), F.lit(0))


def raw_word_terms(c: Column, min_len: int = 3) -> Column:
    """Lower-cased maximal runs of ``min_len``+ word characters, accents kept."""
    return F.regexp_extract_all(F.lower(c), F.lit(WORD + "{%d,}" % min_len), F.lit(0))


# White space as Python's str.split() sees it: Unicode white space plus the
# ASCII information separators.
_WS = r"(?U)[\s\x1c-\x1f]+"


def space_terms(c: Column, min_len: int = 3) -> Column:
    """Lower-cased white-space pieces of at least ``min_len`` code points."""
    pieces = F.split(F.lower(c), _WS)
    return F.filter(pieces, lambda x: F.length(x) >= min_len)
