"""Key-shaped text helpers: ISBN normal form and delivery path parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISBN_LENGTH = 10


def isbn_normal_form(c: Column | str) -> Column:
    """ISBN text without white space and hyphens, upper-cased, left-padded with
    ``'0'`` to ten characters when shorter. Longer values are kept whole."""
    c = F.col(c) if isinstance(c, str) else c
    bare = F.upper(F.regexp_replace(c, r"[\s-]", ""))
    return F.when(F.length(bare) < ISBN_LENGTH, F.lpad(bare, ISBN_LENGTH, "0")).otherwise(bare)


def path_segment(c: Column | str, index: int) -> Column:
    """Segment ``index`` (0-based) of a ``/``-separated path, NULL when missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.get(F.split(c, "/"), index)


def batch_day(src_file: Column | str) -> Column:
    """The batch day written in a delivery path ``<zone>/<name>/<yyyy-mm-dd>/<file>``."""
    return F.try_to_date(path_segment(src_file, 2), "yyyy-MM-dd")
