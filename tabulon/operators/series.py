"""Robust statistics of short series: trends over periods, and values far above their surroundings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A trend is significant beyond this many standard deviations.
SIGNIFICANT_Z = 1.96
# Median absolute differences below this count as this much.
LEAST_SPREAD = 1.0


def array_median(values: Column) -> Column:
    """Median of an array without NULLs; the middle two of an even number are averaged."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def robust_trends(means: DataFrame, keys: Sequence[str], period: str, value: str) -> DataFrame:
    """Median slope and significant direction of each series with two periods or more.

    ``means`` has one row per series (``keys``) and whole-numbered ``period``.
    Output: ``keys``, ``n`` (periods), ``slope`` (median change per period over
    all pairs of periods) and ``trend``: ``rising``, ``falling`` or ``none``, by
    the rank test on the pairs that rise and fall. A series is held as one
    array, so it must be as short as a calendar: one entry a year or a month.
    """
    point = F.struct(F.col(period).alias("t"), F.col(value).alias("v"))
    series = means.groupBy(*keys).agg(F.array_sort(F.collect_list(point)).alias("points")).where(F.size("points") > 1)
    changes = F.flatten(F.transform("points", lambda a, i: F.transform(
        F.slice("points", i + 2, F.size("points")),
        lambda b: F.struct(((b["v"] - a["v"]) / (b["t"] - a["t"])).alias("slope"), F.signum(b["v"] - a["v"]).alias("sign")),
    )))
    found = series.select(*keys, F.size("points").cast("long").alias("n"), changes.alias("changes")).select(
        *keys, "n", array_median(F.col("changes.slope")).alias("slope"),
        F.aggregate("changes.sign", F.lit(0.0), lambda total, sign: total + sign).alias("s"),
    )
    n = F.col("n")
    z = (F.col("s") - F.signum("s")) / F.sqrt(n * (n - 1) * (2 * n + 5) / 18)
    trend = F.when(z > SIGNIFICANT_Z, "rising").when(z < -SIGNIFICANT_Z, "falling").otherwise("none")
    return found.select(*keys, "n", "slope", trend.alias("trend"))


def local_spikes(daily: DataFrame, keys: Sequence[str], day: str, value: str, days: int = 30, times: float = 10.0) -> DataFrame:
    """Rows of ``daily`` whose ``value`` lies far above the median of the days around it.

    ``daily`` has one row per series (``keys``) and ``day``. The surroundings
    reach ``days`` calendar days back and ahead. A row stays if it exceeds their
    ``median`` by more than ``times`` their ``mad``, the median absolute
    difference from it (at least 1 for this test); both columns are added.
    """
    number = F.unix_date(day)
    near = Window.partitionBy(*keys).orderBy(number).rangeBetween(-days, days)
    # At most one value for each of the days around.
    around = daily.withColumn("_near", F.collect_list(value).over(near)).withColumn("median", array_median(F.col("_near")))
    high = around.where(F.col(value) - F.col("median") > times * LEAST_SPREAD)
    spread = array_median(F.transform("_near", lambda x: F.abs(x - F.col("median"))))
    measured = high.withColumn("mad", spread).drop("_near")
    return measured.where(F.col(value) - F.col("median") > times * F.greatest("mad", F.lit(LEAST_SPREAD)))
