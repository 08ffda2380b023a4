"""Ratings split into what the item and what the rater contributes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.operators.skew import hot_key_join
from tabulon.session import checkpoint_root

# Effects are at most this far from the exact solution.
TOLERANCE = 1e-5


class Effects(NamedTuple):
    """``mean`` of all values (None without any), ``items(item, n, total, effect)`` and ``raters(rater, n, total, effect)``."""

    mean: float | None
    items: DataFrame
    raters: DataFrame


def rating_effects(ratings: DataFrame, tolerance: float = TOLERANCE) -> Effects:
    """Effects e of items and f of raters in ``ratings(item, rater, value)``.

    They minimise the sum of (value - mean - e - f)^2 over all ratings, plus
    the sums of all e^2 and of all f^2, so an effect known from few ratings
    stays near 0. Ratings without an item, rater or value are left out.

    The raters' effects follow from the items', which leaves one equation per
    item. Conjugate gradients solve these; a round is a join and an aggregate
    each way over the distinct pairs. No row of the equations' inverse adds up
    to more than 1, so the largest residual bounds the error of every effect.
    """
    checkpoint_root(ratings.sparkSession)
    rated = ratings.dropna(subset=["item", "rater", "value"])
    pairs = rated.groupBy("item", "rater").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total")).checkpoint()
    mean = pairs.select(F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).first()[0]

    def side(key: str) -> DataFrame:
        sums = pairs.groupBy(key).agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.count(F.lit(1)).alias("pairs"))
        return sums.withColumn("over", F.col("total") - F.col("n") * F.lit(mean)).checkpoint()

    items, raters = side("item"), side("rater")

    def passed(weights: DataFrame, sender: str, receiver: str) -> DataFrame:
        """Sums of the senders' ``weight`` over the ratings of each receiver, as ``got``."""
        counts = items if sender == "item" else raters
        joined = hot_key_join(pairs.select("item", "rater", "n"), weights, sender, counts, "pairs")
        return joined.groupBy(receiver).agg(F.sum(F.col("n") * F.col("weight")).alias("got"))

    def shared(weights: DataFrame) -> DataFrame:
        """What the items' ``weight`` takes from other items through their common raters."""
        back = passed(weights, "item", "rater").join(raters, "rater").select("rater", (F.col("got") / (F.col("n") + 1)).alias("weight"))
        return passed(back, "rater", "item")

    means = raters.select("rater", (F.col("over") / (F.col("n") + 1)).alias("weight"))
    size, r, p, q = F.col("n") + 1, F.col("r"), F.col("p"), F.col("q")
    state = items.join(passed(means, "rater", "item"), "item").select(
        "item", "n", F.lit(0.0).alias("effect"), (F.col("over") - F.col("got")).alias("r"), ((F.col("over") - F.col("got")) / size).alias("p")
    ).checkpoint()
    while True:
        state = state.join(shared(state.select("item", p.alias("weight"))), "item").withColumn("q", size * p - F.col("got")).drop("got").checkpoint()
        worst, rr, pq, rq, qq = state.agg(
            F.max(F.abs(r)), F.sum(r * r / size), F.sum(p * q), F.sum(r * q / size), F.sum(q * q / size)
        ).first()
        if worst is None or not worst > tolerance:
            break
        step = rr / pq
        turn = (rr - 2 * step * rq + step * step * qq) / rr
        rest = r - F.lit(step) * q
        state = state.select("item", "n", (F.col("effect") + F.lit(step) * p).alias("effect"), rest.alias("r"), (rest / size + F.lit(turn) * p).alias("p"))
    effects = state.select("item", "effect")
    of_raters = raters.join(passed(effects.withColumnRenamed("effect", "weight"), "item", "rater"), "rater")
    return Effects(
        mean,
        items.join(effects, "item").select("item", "n", "total", "effect"),
        of_raters.select("rater", "n", "total", ((F.col("over") - F.col("got")) / size).alias("effect")),
    )
