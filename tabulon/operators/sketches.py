"""Approximate aggregates with stated error bounds.

Both sketches are bounded per group, so they merge cheaply on the map
side and never buffer a group's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.operators.columns import quoted

# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10_000

# Base-2 logarithm of a distinct counter's size. Its relative standard error is
# about 1.6% here, and small sets are kept as they are, so they count exactly.
DISTINCT_LOG_SIZE = 12


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], q: float, suffix: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row with an estimated ``q``-quantile of each column.

    Each estimate is an actual value of the column whose rank is within
    ``N / accuracy`` of ``q * N``.
    """
    return df.agg(
        *[F.percentile_approx(quoted(c), q, accuracy).alias(f"{c}{suffix}") for c in cols]
    )


def approx_percentiles(
    df: DataFrame, col: str, ps: Sequence[float], prefix: str = "p", accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row of estimated percentiles ``p10`` ... of one column, from one sketch."""
    arr = F.percentile_approx(quoted(col), list(ps), accuracy)
    names = [f"{prefix}{round(p * 100):d}" for p in ps]
    return df.agg(arr.alias("_p")).select(*[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def approx_count_distinct_by(
    df: DataFrame, keys: Sequence[str], col: str, alias: str, log_size: int = DISTINCT_LOG_SIZE
) -> DataFrame:
    """Estimated distinct non-null values of ``col`` per group (HyperLogLog).

    Repeats never inflate the estimate: the sketch only records which hashes
    were seen.
    """
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(log_size))).cast("bigint").alias(alias))
