"""Expressions over lists packed into one string, such as ``'a, b, c'``.

Two splitting rules are used by the jobs:

- *raw pieces*: split at every comma and keep each piece exactly, so pieces
  after the first keep their leading space and an empty string is one piece;
- *clean pieces*: split at commas, strip surrounding white space and drop
  empty pieces (and, for friend lists, the ``None`` placeholder).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space (ASCII space, tab, newline, vertical tab, form feed,
# carriage return), as Java regular expressions define \s.
_EDGE_SPACE = r"^\s+|\s+$"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_pieces(c: str | Column, sep: str = ",") -> Column:
    """Split at every ``sep`` (a regular expression) and keep pieces exactly."""
    return F.split(as_col(c), sep)


def count_raw_pieces(c: str | Column, sep: str = ",") -> Column:
    """Number of raw pieces (separators + 1) without building the array.

    ``'x'`` gives 1, ``'x, y'`` 2 and ``''`` 1; NULL stays NULL.
    """
    col = as_col(c)
    return (F.length(col) - F.length(F.replace(col, F.lit(sep), F.lit(""))) + 1).cast(
        "bigint"
    )


def strip_space(c: str | Column) -> Column:
    """Remove surrounding white space (not only spaces, unlike ``trim``)."""
    return F.regexp_replace(as_col(c), _EDGE_SPACE, "")


def clean_pieces(c: str | Column, drop: tuple[str, ...] = ()) -> Column:
    """Split at commas, strip each piece, drop empty pieces and ``drop`` values."""
    stripped = F.transform(F.split(as_col(c), ","), strip_space)
    dropped = set(drop)

    def keep(x: Column) -> Column:
        cond = x != F.lit("")
        for value in sorted(dropped):
            cond = cond & (x != F.lit(value))
        return cond

    return F.filter(stripped, keep)
