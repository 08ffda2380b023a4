"""Grouped and whole-table statistics.

Every statistic is one aggregate, so Spark computes partial results on each
partition and shuffles only those (a hot key costs one partial row per task).
Scalar results are returned as one-row DataFrames; the operators that reuse
them reference them as scalar subqueries, which Spark evaluates once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.stats import pearson, varies
from tabulon.operators.columns import long_measures, quoted


def group_count(df: DataFrame, keys: Sequence[str], alias: str = "count") -> DataFrame:
    """Rows per group, repeats included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(alias))


def group_count_distinct(df: DataFrame, keys: Sequence[str], col: str, alias: str) -> DataFrame:
    """Exact number of distinct non-null values of ``col`` per group.

    Spark plans this as two aggregates: distinct (key, value) pairs first,
    shuffled on both, then a count per key from partial counts, so a hot key
    is combined on the map side. A group whose values are all NULL gets 0.
    """
    return df.groupBy(*keys).agg(F.count_distinct(col).cast("bigint").alias(alias))


def group_means(df: DataFrame, keys: Sequence[str], cols: Sequence[str], suffix: str = "_mean") -> DataFrame:
    """Mean of each column per group; rows with a missing key are dropped."""
    return df.na.drop(subset=list(keys)).groupBy(*keys).agg(
        *[F.avg(c).alias(f"{c}{suffix}") for c in cols]
    )


def column_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Whole-table ``(column_name, non_null, mean)`` for each column, one scan."""
    stats = df.agg(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(quoted(c)).alias("non_null"),
                F.avg(quoted(c)).cast("double").alias("mean"),
            ).alias(f"s{i}")
            for i, c in enumerate(cols)
        ]
    )
    return stats.select(F.inline(F.array(*[F.col(f"s{i}") for i in range(len(cols))])))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, n)`` for every non-null value of each column.

    One scan and one shuffle of partial counts; no group's values are ever
    held in a single buffer.
    """
    longed = long_measures(
        df, [], {c: quoted(c).cast("string") for c in cols}, "column_name", "value"
    )
    return longed.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def column_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Commonest non-null value of each column; ties go to the smallest value.

    Returns one row with one column per input column. Built from grouped
    counts, so high-cardinality columns stay distributed.
    """
    counts = value_counts(df, cols)
    best = counts.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("mode")
    )
    row = best.agg(
        *[
            F.max(F.when(F.col("column_name") == F.lit(c), F.col("mode"))).alias(c)
            for c in cols
        ]
    )
    return row


def percentiles(df: DataFrame, col: str, ps: Sequence[float], prefix: str = "p") -> DataFrame:
    """Exact, linearly interpolated percentiles of ``col`` as one row.

    One ``percentile`` call with an array of probabilities, so the values are
    buffered once. Spark keeps one entry per distinct value; counts and index
    values have few distinct values.
    """
    arr = F.percentile(quoted(col), list(ps))
    names = [f"{prefix}{round(p * 100):d}" for p in ps]
    return df.agg(arr.alias("_p")).select(
        *[F.col("_p")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )


def column_quantiles(df: DataFrame, cols: Sequence[str], q: float, suffix: str | None = None) -> DataFrame:
    """Exact quantile ``q`` of each column in one aggregate, as one row."""
    sfx = suffix if suffix is not None else f"_q{round(q * 100):d}"
    return df.agg(*[F.percentile(quoted(c), q).cast("double").alias(f"{c}{sfx}") for c in cols])


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(col_x, col_y, r)`` for every ordered pair of columns.

    Each unordered pair is computed once in a single aggregate and mirrored,
    so r(x, y) equals r(y, x) exactly. The diagonal is 1.0 unless the column
    is constant or has fewer than two values.
    """
    aggs: list[Column] = []
    pairs: list[tuple[str, str, str]] = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if j < i:
                continue
            name = f"r_{i}_{j}"
            if i == j:
                expr = F.when(varies(quoted(x), quoted(x)), F.lit(1.0))
            else:
                expr = pearson(quoted(x), quoted(y))
            aggs.append(expr.cast("double").alias(name))
            pairs.append((x, y, name))
    one = df.agg(*aggs)
    structs = []
    for x, y, name in pairs:
        structs.append(F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"), F.col(name).alias("r")))
        if x != y:
            structs.append(F.struct(F.lit(y).alias("col_x"), F.lit(x).alias("col_y"), F.col(name).alias("r")))
    return one.select(F.inline(F.array(*structs)))


def with_empty_periods(per_period: DataFrame, period: str, step: Column, by: Sequence[str] = ()) -> DataFrame:
    """Add the missing periods between the first and the last, with NULL in the other columns.

    ``per_period`` has one row per period, or per period and group ``by``, so
    the window orders no more rows than the calendar has periods, and the
    source is read once. A row whose period is NULL stays as it is.
    """
    following = F.lead(period).over(Window.partitionBy(*by).orderBy(period))
    spans = per_period.withColumn("_last", F.coalesce(following - step, F.col(period)))
    spread = spans.withColumn("_period", F.explode_outer(F.sequence(F.col(period), F.col("_last"), step)))
    own = F.col("_period").eqNullSafe(F.col(period))
    return spread.select(*[
        F.col("_period").alias(c) if c == period else quoted(c) if c in by else F.when(own, quoted(c)).alias(c)
        for c in per_period.columns
    ])


def resample_yearly(
    df: DataFrame, date_col: str | Column, cols: Sequence[str], label: str = "period_end", suffix: str = "_mean"
) -> DataFrame:
    """Mean of each column per calendar year, labelled 31 December.

    Every year from the earliest to the latest appears; a year without rows
    has NULL means.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    dated = df.select(F.year(d).alias("_year"), *[quoted(c) for c in cols])
    means = dated.filter(F.col("_year").isNotNull()).groupBy("_year").agg(
        *[F.avg(c).alias(f"{c}{suffix}") for c in cols]
    )
    return with_empty_periods(means, "_year", F.lit(1)).select(
        F.make_date(F.col("_year"), F.lit(12), F.lit(31)).alias(label),
        *[F.col(f"{c}{suffix}") for c in cols],
    )


def linear_fit(df: DataFrame, y: str, x: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` over complete pairs.

    One row: ``n``, ``slope``, ``intercept`` and ``r2``; the last three are NULL
    when ``x`` is constant or fewer than two pairs exist.
    """
    yc, xc = quoted(y), quoted(x)
    sxx = F.regr_sxx(yc, xc)
    sxy = F.regr_sxy(yc, xc)
    syy = F.regr_syy(yc, xc)
    slope = F.try_divide(sxy, sxx)
    intercept = F.regr_avgy(yc, xc) - slope * F.regr_avgx(yc, xc)
    # r2 is 1 for a perfect fit; a constant y with varying x fits exactly.
    sloped = varies(xc, yc)
    r2 = F.when(sloped, F.when(varies(yc, xc), F.try_divide(sxy * sxy, sxx * syy)).otherwise(F.lit(1.0)))
    return df.agg(
        F.regr_count(yc, xc).cast("bigint").alias("n"),
        F.when(sloped, slope).cast("double").alias("slope"),
        F.when(sloped, intercept).cast("double").alias("intercept"),
        r2.cast("double").alias("r2"),
    )


def moment_parts(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Per group: ``_n`` (rows), ``_k`` (non-null values), ``_mean``, ``_m2``,
    ``_min`` and ``_max``.

    ``_m2`` is the sum of squared deviations from the group mean. These parts
    merge with :func:`merge_moments`, so a large table can be reduced to one
    row per fine key before it is joined and grouped more coarsely.
    """
    c = quoted(col)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(c).alias("_k"),
        F.avg(c).alias("_mean"),
        (F.var_pop(c) * F.count(c)).alias("_m2"),
        F.min(c).alias("_min"),
        F.max(c).alias("_max"),
    )


def merge_moments(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge :func:`moment_parts` rows per ``keys`` into rows, mean and deviation.

    Output: ``keys``, ``num_rows``, ``mean`` and ``stddev`` (sample deviation,
    NULL below two values, exactly 0.0 when all values are equal). One
    aggregate, with no join back on ``keys`` (which a hot key would skew):

    ``M2 = sum(m2_i) + sum(k_i * mean_i^2) - (sum(k_i * mean_i))^2 / K``.

    The second part is the spread of the part means, whose magnitude is
    bounded by the value range, so the subtraction keeps full relative
    precision unless the part means are all but equal; the within-part sums
    come from Spark's stable variance. A NULL key is a group of its own.
    """
    k = F.col("_k")
    mean = F.col("_mean")
    merged = parts.groupBy(*keys).agg(
        F.sum("_n").alias("num_rows"),
        F.sum(k).alias("_kk"),
        F.sum(k * mean).alias("_s1"),
        F.sum(k * mean * mean).alias("_s2"),
        F.sum(F.coalesce(F.col("_m2"), F.lit(0.0))).alias("_w"),
        F.min("_min").alias("_lo"),
        F.max("_max").alias("_hi"),
    )
    between = F.greatest(F.col("_s2") - F.col("_s1") * F.col("_s1") / F.col("_kk"), F.lit(0.0))
    m2 = F.col("_w") + between
    stddev = F.when(
        F.col("_kk") >= 2,
        F.when(F.col("_lo") == F.col("_hi"), F.lit(0.0)).otherwise(F.sqrt(m2 / (F.col("_kk") - 1))),
    )
    return merged.select(
        *keys,
        F.col("num_rows").cast("bigint").alias("num_rows"),
        F.try_divide(F.col("_s1"), F.col("_kk")).cast("double").alias("mean"),
        stddev.cast("double").alias("stddev"),
    )
