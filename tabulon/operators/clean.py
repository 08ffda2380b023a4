"""Cleaning: imputation, duplicates and upper-quantile trimming.

Statistics are computed in one aggregate and applied through a scalar
subquery, which Spark evaluates once and broadcasts to every task as a
constant; the table itself is never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.operators.columns import quoted
from tabulon.operators.stats import column_modes


def _scalar_struct(one_row: DataFrame) -> Column:
    """All columns of a one-row DataFrame as one struct-valued scalar subquery."""
    return one_row.select(F.struct(*[quoted(c) for c in one_row.columns]).alias("s")).scalar()


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULLs in each column with that column's most frequent value.

    Each column is filled on its own; ties go to the smallest value. Other
    columns and the row count are unchanged.
    """
    modes = _scalar_struct(column_modes(df, cols))
    return df.withColumns(
        {c: F.coalesce(quoted(c), modes.getField(c).cast(df.schema[c].dataType)) for c in cols}
    )


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULLs with the column's whole-table mean; the columns become doubles.

    Casting first keeps a fractional fill value (an integer column would
    otherwise truncate it).
    """
    means = _scalar_struct(df.agg(*[F.avg(quoted(c)).alias(c) for c in cols]))
    return df.withColumns(
        {c: F.coalesce(quoted(c).cast("double"), means.getField(c)) for c in cols}
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct whole row (NULL equals NULL)."""
    return df.dropDuplicates()


# Extra copies generated by one task for a row that repeats very often.
COPIES_PER_CHUNK = 100_000


def duplicate_rows(df: DataFrame, copies_per_chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """The extra copies: ``n - 1`` copies of a row that occurs ``n`` times.

    One aggregate over all columns (combined on the map side, so a row
    repeated very often is counted in partial sums). The extra copies are
    then described in chunks of at most ``copies_per_chunk``; the chunk
    descriptors are spread over tasks by a hash of the row and chunk number
    before each is expanded, so a row repeated millions of times is not
    regenerated by one task. Output rows plus distinct rows equal the input
    rows.
    """
    cols = [quoted(c) for c in df.columns]
    counted = df.groupBy(*cols).agg((F.count(F.lit(1)) - F.lit(1)).alias("_extra"))
    chunks = counted.filter(F.col("_extra") > 0).select(
        *cols,
        "_extra",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_extra") - 1) / copies_per_chunk))).alias("_chunk"),
    )
    sized = chunks.select(
        *cols, "_chunk", F.least(F.lit(copies_per_chunk), F.col("_extra") - F.col("_chunk") * copies_per_chunk).alias("_size")
    )
    spread = sized.repartition(F.xxhash64(*cols, F.col("_chunk")))
    return spread.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_size"))).alias("_copy")).drop("_copy")


def upper_quantile_thresholds(df: DataFrame, cols: Sequence[str], q: float = 0.99) -> DataFrame:
    """One row with the exact ``q``-quantile of each column (linear interpolation)."""
    return df.agg(*[F.percentile(quoted(c), q).cast("double").alias(c) for c in cols])


def trim_upper_quantile(df: DataFrame, cols: Sequence[str], q: float = 0.99) -> DataFrame:
    """Drop rows above the ``q``-quantile of any listed column.

    All thresholds come from the untrimmed table, in one aggregate; values
    equal to a threshold and missing values stay.
    """
    thresholds = _scalar_struct(upper_quantile_thresholds(df, cols, q))
    cond = F.lit(True)
    for c in cols:
        cond = cond & (quoted(c).isNull() | (quoted(c) <= thresholds.getField(c)))
    return df.filter(cond)


def rows_above_quantile(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str], q: float = 0.99, name_col: str = "pollutant",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per (input row, column) whose value is strictly above the column's quantile.

    Output columns: ``keep``, then ``name_col`` (the column's name, or its
    entry in ``names``), ``threshold`` and ``value``. All thresholds come
    from one aggregate; NULL values never qualify.
    """
    thresholds = _scalar_struct(upper_quantile_thresholds(df, cols, q))
    labels = list(names) if names is not None else list(cols)
    structs = [
        F.struct(
            F.lit(label).alias(name_col),
            thresholds.getField(c).alias("threshold"),
            quoted(c).alias("value"),
        )
        for c, label in zip(cols, labels)
    ]
    longed = df.select(*[quoted(k) for k in keep], F.inline(F.array(*structs)))
    return longed.filter(F.col("value") > F.col("threshold"))
