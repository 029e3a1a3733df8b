"""Column-level cleaning rules.

Every rule is a ``Column -> Column`` built only from Spark's own expressions, so it
stays inside whole-stage code generation and behaves the same with ANSI mode on or
off (``try_cast`` never raises).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of a field.
EDGE_SPACE = r"^\s+|\s+$"
# An optional sign and digits, optionally followed by a point and more digits.
DECIMAL_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?$"
# An optional sign and digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text without leading and trailing white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def lenient_int(c: Column | str) -> Column:
    """Integer part of trimmed ``[+-]digits[.digits]`` text, else NULL.

    The fraction is dropped, never rounded (``'90.9'`` gives 90). Values outside the
    INT range give NULL rather than an error.
    """
    return F.regexp_extract(trimmed(c), DECIMAL_TEXT, 1).try_cast("int")


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is ``[+-]digits[.digits]``; NULL input gives NULL."""
    return trimmed(c).rlike(DECIMAL_TEXT)


def strict_int(c: Column | str) -> Column:
    """Trimmed ``[+-]digits`` text within the INT range as an int, else NULL.

    ``'8.0'`` and ``''`` give NULL, ``' 8'`` gives 8.
    """
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def null_outside(c: Column | str, low: int, high: int) -> Column:
    """Keeps values within ``[low, high]`` (both inclusive) and sets the rest to NULL."""
    c = _col(c)
    return F.when(c.between(low, high), c)


def replace_text(c: Column | str, find: str, replacement: str) -> Column:
    """Replaces every occurrence of ``find`` (literal, case-sensitive, unanchored)."""
    return F.replace(_col(c), F.lit(find), F.lit(replacement))


def split_parts(c: Column | str, sep: str, count: int, trim: bool = False) -> list[Column]:
    """Parts ``0 .. count-1`` of the text split at every ``sep``.

    A missing part is NULL, an empty part is ``''``, later parts are dropped. With
    ``trim`` each part loses its surrounding white space.
    """
    parts = F.split(_col(c), _regex_quote(sep))
    out = []
    for i in range(count):
        p = F.get(parts, i)
        out.append(trimmed(p) if trim else p)
    return out


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)
