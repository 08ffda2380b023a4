"""What ratings say once the raters are known: fair means, and stars not yet given."""

from __future__ import annotations

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.dates import try_timestamp_ntz
from tabulon.operators.effects import rating_effects
from tabulon.operators.ranking import dense_positions
from tabulon.operators.skew import hot_key_join
from tabulon.sources.readers import read_table

# Reviews written before this day are learned from; pairs of later ones are predicted.
FIRST_PREDICTED_DAY = "2021-01-01"
# Tastes that a member and a business may share, and how strongly weak ones are held back.
TASTES = 8
TASTE_PENALTY = 0.5
# What a prediction is made of, beside the overall mean.
SIGNALS = ("item_effect", "rater_effect", "agreement")
# One in so many training pairs tells how far the signals can be trusted.
HELD_BACK = 5


def fair_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stars of each business, and the same corrected for how strict its reviewers are elsewhere."""
    reviews = read_table(spark, data_dir, "reviews")
    found = rating_effects(reviews.select(F.col("business_id").alias("item"), F.col("user_id").alias("rater"), F.col("stars").alias("value")))
    return found.items.select(
        F.col("item").alias("business_id"), F.col("n").alias("num_reviews"), (F.col("total") / F.col("n")).alias("mean_stars"),
        (F.lit(found.mean) + F.col("effect")).cast("double").alias("adjusted_stars"),
    )


def predicted_business_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars expected from members for businesses they first reviewed after the training period.

    A prediction is the overall mean and three signals: the effects of the
    business and of the member, and how well their tastes agree. One training
    pair in five is first kept back to find how far each signal can be trusted.
    Who or what has no training review adds nothing; without any training
    review, all predictions are 3.
    """
    reviews = read_table(spark, data_dir, "reviews").select(
        F.col("business_id").alias("item"), F.col("user_id").alias("rater"), F.col("stars").alias("value"), try_timestamp_ntz("date").alias("time")
    )
    early = F.col("time") < F.lit(FIRST_PREDICTED_DAY).cast("timestamp_ntz")
    known = reviews.where(early).drop("time").dropna()
    asked = reviews.where(~early).select("item", "rater").distinct().join(known, ["item", "rater"], "left_anti")
    held = F.pmod(F.xxhash64("item", "rater"), F.lit(HELD_BACK)) == 0
    trust = signal_weights(rating_signals(known.where(~held), known.where(held)))
    found = rating_signals(known, asked)
    stars = F.coalesce("mean", F.lit(3.0)) + sum(F.col(s) * F.lit(w) for s, w in zip(SIGNALS, trust))
    return found.select(
        F.col("rater").alias("user_id"), F.col("item").alias("business_id"), F.greatest(F.lit(1.0), F.least(F.lit(5.0), stars)).alias("predicted_stars")
    )


def rating_signals(known: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked(item, rater, ...)`` with the ``mean`` of ``known(item, rater, value)`` and the three ``SIGNALS``.

    Tastes are factors of what the mean and the effects leave of the ratings.
    """
    asked = asked.checkpoint()
    found = rating_effects(known, tolerance=0.001)
    if found.mean is None:
        return asked.select("*", F.lit(None).cast("double").alias("mean"), *[F.lit(0.0).alias(s) for s in SIGNALS])
    # The factorisation takes whole numbers below 2^31 as ids.
    sides = {
        "item": dense_positions(found.items, ["item"], out="item_no").checkpoint(),
        "rater": dense_positions(found.raters, ["rater"], out="rater_no").checkpoint(),
    }
    rated = known
    for key, side in sides.items():
        numbered = side.select(key, F.col(f"{key}_no").cast("int"), F.col("effect").alias(f"{key}_effect"))
        rated = hot_key_join(rated, numbered, key, side)
    left = F.col("value") - F.lit(found.mean) - F.col("item_effect") - F.col("rater_effect")
    rest = rated.select("item_no", "rater_no", left.cast("float").alias("left")).checkpoint()
    model = ALS(userCol="rater_no", itemCol="item_no", ratingCol="left", rank=TASTES, regParam=TASTE_PENALTY, maxIter=10, seed=5).fit(rest)
    for (key, side), factors in zip(sides.items(), (model.itemFactors, model.userFactors)):
        learned = side.join(factors.select(F.col("id").alias(f"{key}_no"), "features"), f"{key}_no", "left")
        learned = learned.select(key, F.col("effect").alias(f"{key}_effect"), F.col("features").alias(f"{key}_tastes"))
        asked = hot_key_join(asked, learned, key, asked.groupBy(key).agg(F.count(F.lit(1)).alias("n")), how="left")
    both = F.zip_with("item_tastes", "rater_tastes", lambda x, y: (x * y).cast("double"))
    agreement = F.aggregate(both, F.lit(0.0), lambda total, x: total + x)
    signals = {"item_effect": F.col("item_effect"), "rater_effect": F.col("rater_effect"), "agreement": agreement}
    asked = asked.withColumns({"mean": F.lit(found.mean)} | {s: F.coalesce(signals[s], F.lit(0.0)) for s in SIGNALS})
    return asked.drop("item_tastes", "rater_tastes")


def signal_weights(rated: DataFrame) -> list[float]:
    """Weights of the ``SIGNALS`` that fit ``value`` best, by least squares; near 0 with few ratings."""
    left = F.col("value") - F.col("mean")
    columns = [F.col(s) for s in SIGNALS]
    # Twelve sums, whatever the number of ratings.
    sums = rated.agg(*[F.coalesce(F.sum(a * b), F.lit(0.0)) for a in columns for b in (*columns, left)]).first()
    table = np.array(sums, dtype=float).reshape(len(SIGNALS), -1)
    return np.maximum(np.linalg.solve(table[:, :-1] + np.eye(len(SIGNALS)), table[:, -1]), 0.0).tolist()
