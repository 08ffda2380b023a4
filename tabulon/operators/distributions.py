"""The statistics behind common charts, returned as small tables.

Histograms, box plots, interval bars, scatter counts, shares and trends are
all aggregated on the executors; only the summary rows leave them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.operators.columns import long_measures, quoted

# Two-sided 95% quantile of the standard normal distribution.
Z_95 = 1.959963984540054


def _long(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (), cast: str | None = None) -> DataFrame:
    measures = {c: (quoted(c).cast(cast) if cast else quoted(c)) for c in cols}
    return long_measures(df, ids, measures, "measure", "value").filter(F.col("value").isNotNull())


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """``(measure, bin, lo, hi, n)``: equal-width bins from min to max.

    Bin width is ``(max - min) / bins``; value ``x`` goes to bin
    ``min(floor((x - min) / width), bins - 1)``, so the maximum lands in the
    last bin. A constant column uses ``min - 0.5`` to ``max + 0.5``. Empty bins
    are kept with ``n = 0``; NULLs are skipped; a column without values gives no
    rows. Ranges and bins both come from the counts of the values, so the input
    is read once. The per-measure range table has one row per measure.
    """
    values = _long(df, cols, cast="double").groupBy("measure", "value").agg(F.count(F.lit(1)).alias("_times"))
    # The filter is always true; a shuffle that also carries the counts here serves the bins too.
    ranges = values.where("_times > 0").groupBy("measure").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    ranges = ranges.select(
        "measure",
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    binned = values.where("_times > 0").join(F.broadcast(ranges), "measure").select(
        "measure",
        "_times",
        F.least(
            F.floor((F.col("value") - F.col("_lo")) / F.col("_w")), F.lit(bins - 1)
        ).cast("int").alias("bin"),
    )
    counts = binned.groupBy("measure", "bin").agg(F.sum("_times").alias("n"))
    grid = ranges.select(
        "measure", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    out = grid.join(counts, ["measure", "bin"], "left")
    return out.select(
        "measure",
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lo"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def _value_counts(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """``(measure, key, value, n)``: how often each value occurs per group.

    Rows with a missing key or value are skipped. Combined per task before
    the shuffle, so a group holding a large share of the rows arrives as at
    most one row per distinct value from each task.
    """
    values = _long(df.filter(quoted(key).isNotNull()), cols, ids=[key])
    return values.groupBy("measure", key, "value").agg(F.count(F.lit(1)).alias("n"))


def _box_fences(counts: DataFrame, key: str, whis: float) -> DataFrame:
    """Quartiles and whisker fences per (measure, key), from value counts.

    ``percentile`` with the counts as frequencies interpolates exactly as
    over the repeated values.
    """
    quart = counts.groupBy("measure", key).agg(
        F.percentile("value", [0.25, 0.5, 0.75], F.col("n")).alias("_q"), F.sum("n").alias("n")
    )
    return quart.select(
        "measure",
        key,
        "n",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
    ).withColumns(
        {
            "_lo_fence": F.col("q1") - F.lit(whis) * (F.col("q3") - F.col("q1")),
            "_hi_fence": F.col("q3") + F.lit(whis) * (F.col("q3") - F.col("q1")),
        }
    )


def _outside(fences_joined: DataFrame) -> Column:
    return (F.col("value") < F.col("_lo_fence")) | (F.col("value") > F.col("_hi_fence"))


def box_stats(df: DataFrame, key: str, cols: Sequence[str], whis: float = 1.5) -> DataFrame:
    """Box-plot statistics per (measure, key).

    Quartiles are exact (linear interpolation). A whisker is the farthest value
    within ``whis`` IQR of the box and never inside the box; outliers lie beyond
    the whiskers. Rows with a missing key or value are skipped.

    Everything after the first aggregate works on value counts (one row per
    distinct value of a group), so neither the quartiles nor the whiskers
    re-read the rows, and a hot group costs no more than its distinct values.
    """
    counts = _value_counts(df, key, cols)
    fences = _box_fences(counts, key, whis)
    joined = counts.join(fences.drop("n"), ["measure", key])
    whisk = joined.groupBy("measure", key).agg(
        F.min(F.when(F.col("value") >= F.col("_lo_fence"), F.col("value"))).alias("_wl"),
        F.max(F.when(F.col("value") <= F.col("_hi_fence"), F.col("value"))).alias("_wh"),
        F.sum(F.when(_outside(joined), F.col("n")).otherwise(F.lit(0))).alias("num_outliers"),
    )
    out = fences.join(whisk, ["measure", key])
    return out.select(
        "measure",
        key,
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.col("_wl").cast("double")).alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("_wh").cast("double")).alias("whisker_high"),
        F.col("num_outliers").cast("bigint").alias("num_outliers"),
    )


def box_outliers(df: DataFrame, key: str, cols: Sequence[str], whis: float = 1.5) -> DataFrame:
    """``(measure, key, value, n)`` for every value drawn beyond the whiskers.

    A value is beyond a whisker exactly when it is beyond the fence
    ``q1 - whis * IQR`` or ``q3 + whis * IQR``.
    """
    counts = _value_counts(df, key, cols)
    fences = _box_fences(counts, key, whis)
    joined = counts.join(fences.drop("n"), ["measure", key])
    return joined.filter(_outside(joined)).select(
        "measure", key, "value", F.col("n").cast("bigint").alias("n")
    )


def group_mean_interval(
    df: DataFrame, key: str, cols: Sequence[str], z: float = Z_95
) -> DataFrame:
    """Mean per (measure, key) with a normal-approximation interval.

    ``lo, hi = mean -/+ z * s / sqrt(n)`` with ``s`` the sample deviation; both
    are NULL when ``n`` is 1. Rows with a missing key or value are skipped.
    """
    values = _long(df.filter(quoted(key).isNotNull()), cols, ids=[key])
    agg = values.groupBy("measure", key).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("_s")
    )
    half = F.lit(z) * F.col("_s") / F.sqrt(F.col("n"))
    return agg.select(
        "measure",
        key,
        F.col("n").cast("bigint").alias("n"),
        F.col("mean").cast("double").alias("mean"),
        (F.col("mean") - half).alias("lo"),
        (F.col("mean") + half).alias("hi"),
    )


def scatter_counts(df: DataFrame, x: str, y: str, bins: int | None = None) -> DataFrame:
    """Each distinct ``(x, y)`` point with its multiplicity ``n``.

    With ``bins``, points are counted on a ``bins`` x ``bins`` grid instead:
    ``(x_bin, y_bin, n)`` with each axis cut as :func:`histogram` cuts it
    (equal widths from min to max, maximum in the last bin); rows missing
    either value are skipped and empty cells are absent.
    """
    if bins is None:
        return df.groupBy(quoted(x), quoted(y)).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    pts = df.select(quoted(x).cast("double").alias("_x"), quoted(y).cast("double").alias("_y")).na.drop()
    rng = pts.agg(
        F.min("_x").alias("x0"), F.max("_x").alias("x1"), F.min("_y").alias("y0"), F.max("_y").alias("y1")
    ).select(F.struct("*").alias("r")).scalar()

    def cell(v: str, lo, hi):
        lo2 = F.when(lo == hi, lo - 0.5).otherwise(lo)
        hi2 = F.when(lo == hi, hi + 0.5).otherwise(hi)
        w = (hi2 - lo2) / F.lit(float(bins))
        return F.least(F.floor((F.col(v) - lo2) / w), F.lit(bins - 1)).cast("int")

    binned = pts.select(
        cell("_x", rng.getField("x0"), rng.getField("x1")).alias("x_bin"),
        cell("_y", rng.getField("y0"), rng.getField("y1")).alias("y_bin"),
    )
    return binned.groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def measure_shares(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(measure, total, share)``: each column's sum and its share of all sums.

    One aggregate; the share is NULL when the grand total is 0.
    """
    sums = df.agg(*[F.sum(quoted(c)).cast("bigint").alias(f"_t{i}") for i, c in enumerate(cols)])
    grand = sum((F.coalesce(F.col(f"_t{i}"), F.lit(0)) for i in range(len(cols))), F.lit(0))
    structs = [
        F.struct(
            F.lit(c).alias("measure"),
            F.col(f"_t{i}").alias("total"),
            F.try_divide(F.col(f"_t{i}").cast("double"), F.when(grand != 0, grand.cast("double"))).alias("share"),
        )
        for i, c in enumerate(cols)
    ]
    return sums.select(F.inline(F.array(*structs)))


def trend_by_period(df: DataFrame, period: str, cols: Sequence[str]) -> DataFrame:
    """``(measure, period, n, mean, min, max)`` per value of the period column.

    Rows with a missing period or value are skipped; periods without rows are
    absent.
    """
    values = _long(df.filter(quoted(period).isNotNull()), cols, ids=[period])
    return values.groupBy("measure", period).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("value").cast("double").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
