"""Expressions on arrays that Spark's functions lack."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(items: Column, kind: str, join: Callable[[Column, Column], Column]) -> Column:
    """Each entry of an array of type ``kind`` joined with all before it.

    Every step joins entries twice as far apart, so n entries take n log n
    steps; growing an array entry by entry would take n squared.
    """
    widths = F.array(*[F.lit(1 << bit) for bit in range(31)])

    def step(a: Column, width: Column) -> Column:
        wider = F.transform(a, lambda x, i: F.when(i < width, x).otherwise(join(F.get(a, i - width), x)))
        return F.when(F.size(a) > width, wider).otherwise(a).cast(f"array<{kind}>")

    return F.aggregate(widths, items.cast(f"array<{kind}>"), step)
