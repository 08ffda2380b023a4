"""Reshaping of columns, and removal of rows by key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.operators.skew import hot_key_join, sampled_counts


def quoted(name: str) -> Column:
    """Column by exact name, even with spaces, dots or parentheses."""
    return F.col("`" + name.replace("`", "``") + "`")


def remove_rows(df: DataFrame, unwanted: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``key`` does not occur in ``unwanted`` (anti join).

    Deleting by an explicit key replaces deleting by row label; NULL keys
    never match, so such rows stay. With a single key column the anti join
    is skew-safe (see :func:`tabulon.operators.skew.hot_key_join`).
    """
    keys = unwanted.select(*[quoted(k) for k in key]).distinct()
    if len(key) == 1:
        return hot_key_join(df, keys, key[0], sampled_counts(df, key[0]), "n", "left_anti")
    return df.join(keys, list(key), "left_anti")


def long_measures(
    df: DataFrame,
    ids: Sequence[str],
    measures: Mapping[str, str | Column],
    name_col: str = "measure",
    value_col: str = "value",
) -> DataFrame:
    """One row per (input row, measure): ``ids``, the measure's name and value.

    A single projection with ``inline`` over an array of structs, so the input
    is scanned once whatever the number of measures.
    """
    structs = [
        F.struct(F.lit(name).alias(name_col), (F.col(c) if isinstance(c, str) else c).alias(value_col))
        for name, c in measures.items()
    ]
    return df.select(*[quoted(i) for i in ids], F.inline(F.array(*structs)))


def measure_families(
    df: DataFrame,
    ids: Sequence[str],
    families: Iterable[str],
    fields: Mapping[str, str],
    family_col: str = "family",
) -> DataFrame:
    """Long table with one row per (input row, family).

    ``fields`` maps an output name to a column template with ``{f}`` for the
    family, e.g. ``{"aqi": "{f}_aqi"}``. Values are copied unchanged.
    """
    structs = [
        F.struct(
            F.lit(f).alias(family_col),
            *[quoted(tpl.format(f=f)).alias(out) for out, tpl in fields.items()],
        )
        for f in families
    ]
    return df.select(*[quoted(i) for i in ids], F.inline(F.array(*structs)))
