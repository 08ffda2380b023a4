"""Bootstrap: how far group means, and the ranking by them, could differ by chance."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.operators.ranking import top_per_group

# Enough that the ends of a 95% interval are known to a few hundredths of its width.
RESAMPLES = 4000


def resampled_means(values: np.ndarray, counts: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """Means of samples with replacement from a table of values and how often each occurs."""
    n = int(counts.sum())
    order = np.argsort(values)
    values, shares = values[order], counts[order] / n
    draws = np.random.default_rng(seed).multinomial(n, shares, resamples)
    return np.clip(draws @ values / n, values[0], values[-1])


def bootstrap_ranking(df: DataFrame, family: str, group: str, value: str, top: int = 10, resamples: int = RESAMPLES) -> DataFrame:
    """Mean of ``value`` per ``family`` and ``group``, its rank, and how sure both are.

    Rows are reduced to counts per distinct value first, and a sample is drawn
    from those counts at once, so the work doesn't grow with the rows; the column
    should hold whole numbers or few distinct values. Rows with a NULL are left
    out. Output: ``family``, ``group``, ``n``, ``mean``, ``rank`` (highest
    first, ties by group), ``lo`` and ``hi`` (95% interval of the mean) and
    ``top_share``, the share of resamples in which the group's mean is among
    the ``top`` highest of its family. Reruns draw the same samples.
    """
    counts = df.select(family, group, F.col(value).cast("double").alias("value")).dropna().groupBy(family, group, "value").agg(F.count(F.lit(1)).alias("count"))

    def resample(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values, number = rows["value"].to_numpy(), rows["count"].to_numpy()
        means = resampled_means(values, number, resamples, zlib.crc32("\n".join(map(str, key)).encode()))
        lo, hi = np.quantile(means, (0.025, 0.975))
        n = int(number.sum())
        return pd.DataFrame([(*key, n, float(values @ number / n), float(lo), float(hi), means.tolist())])

    kinds = {f.name: f.dataType.simpleString() for f in counts.schema.fields}
    drawn = counts.groupBy(family, group).applyInPandas(
        resample, f"{family} {kinds[family]}, {group} {kinds[group]}, n long, mean double, lo double, hi double, means array<double>"
    ).checkpoint()
    per_draw = drawn.select(family, group, F.posexplode("means").alias("draw", "drawn"))
    per_draw = per_draw.withColumn("one", F.concat_ws(" ", "draw", family))
    highest = top_per_group(per_draw, "one", [F.desc("drawn"), F.asc(group)], top)
    shares = highest.groupBy(family, group).agg((F.count(F.lit(1)) / resamples).alias("top_share"))
    # One row per group of a family is left to rank.
    ranked = top_per_group(drawn.drop("means"), family, [F.desc("mean"), F.asc(group)], 2**31 - 1)
    return ranked.join(shares, [family, group], "left").select(
        family, group, "n", "mean", "rank", "lo", "hi", F.coalesce("top_share", F.lit(0.0)).alias("top_share")
    )
