"""Aggregate expressions with well-defined results on edge cases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions.lists import as_col


def varies(x: Column, other: Column) -> Column:
    """Whether ``x`` takes two values or more over the rows where both are present.

    Sums of squares can't tell: merging them leaves a tiny rest for equal values.
    """
    paired = F.when(other.isNotNull(), x)
    return F.min(paired) < F.max(paired)


def stddev(c: str | Column) -> Column:
    """Sample standard deviation, exactly 0.0 for equal values, NULL below two values."""
    col = as_col(c)
    spread = F.stddev_samp(col)
    return F.when(F.min(col) == F.max(col), spread * F.lit(0.0)).otherwise(spread)


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson's r over rows where both values are present.

    NULL when either side is constant over those rows or there are fewer than
    two; incomplete pairs are skipped.
    """
    xc, yc = as_col(x), as_col(y)
    # regr_* take (y, x); the sums of squares are symmetric in use here.
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    return F.when(varies(xc, yc) & varies(yc, xc), F.try_divide(sxy, F.sqrt(sxx * syy)))
