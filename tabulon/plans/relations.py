"""How businesses, members and their actions relate.

Businesses relate by shared reviewers, shared categories and distance; a
member's review relates to what the member did before it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.dates import try_timestamp_ntz
from tabulon.functions.lists import clean_pieces
from tabulon.operators.listings import listing_groups
from tabulon.operators.nearby import nearby_rivals
from tabulon.operators.overlap import most_similar_sets
from tabulon.operators.temporal import last_before
from tabulon.session import checkpoint_root
from tabulon.sources.readers import read_table

# A set of categories is frequent if one in so many businesses holds it.
FREQUENT_ONE_IN = 200


def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten businesses whose reviewers overlap most with those of each business."""
    reviews = read_table(spark, data_dir, "reviews")
    best = most_similar_sets(reviews.select(F.col("business_id").alias("item"), F.col("user_id").alias("member")), 10)
    return best.select(
        F.col("item").alias("business_id"), "rank", F.col("other").alias("similar_business_id"), "num_shared", "similarity"
    )


def last_tip_before_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review with the last tip that its author had written before, for any business.

    A tip of the same second isn't before the review. Reviews and tips with an
    unreadable time have none.
    """
    time = try_timestamp_ntz("date").alias("time")
    reviews = read_table(spark, data_dir, "reviews").select("review_id", F.col("user_id").alias("key"), "business_id", time)
    tips = read_table(spark, data_dir, "tips").select(F.col("user_id").alias("key"), time, F.col("business_id").alias("value"))
    found = last_before(reviews, tips)
    return found.select(
        "review_id", F.col("key").alias("user_id"), "business_id", F.col("time").alias("review_time"),
        F.col("fact").alias("tip_business_id"), F.col("fact_time").alias("tip_time"),
        F.timestamp_diff("SECOND", F.col("fact_time"), F.col("time")).alias("seconds_before"),
    )


def nearby_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per open business: open businesses within 1 km that share a category, those rated better, and the nearest."""
    open_ = read_table(spark, data_dir, "businesses").where("is_open = 1")
    places = open_.select(
        F.col("business_id").alias("id"), "latitude", "longitude", clean_pieces("categories").alias("tags"), F.col("stars").alias("score")
    )
    found = open_.select("business_id").join(nearby_rivals(places).withColumnRenamed("id", "business_id"), "business_id", "left")
    none = F.lit(0).cast("long")
    return found.select(
        "business_id", F.coalesce("num", none).alias("num_competitors"), F.coalesce("num_better", none).alias("num_better_rated"),
        F.col("nearest").alias("nearest_business_id"), F.col("km").alias("nearest_km"),
    )


def duplicate_business_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses listed more than once under similar names and addresses, with the listing to keep.

    That is the one with the most reviews (ties: the smallest id).
    """
    businesses = read_table(spark, data_dir, "businesses")
    groups = listing_groups(businesses.withColumnRenamed("business_id", "id")).withColumnRenamed("id", "business_id").checkpoint()
    first = F.min(F.struct((-F.col("review_count")).alias("fewer"), "business_id"))["business_id"]
    main = groups.join(businesses.select("business_id", "review_count"), "business_id").groupBy("component_id").agg(first.alias("main_business_id"))
    return groups.join(main, "component_id").select("business_id", "main_business_id", F.col("component_size").alias("group_size"))


def category_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories that occur together on at least 0.5% of all businesses with any, as rules.

    A frequent set gives one rule per category in it, from the others to that one.
    """
    checkpoint_root(spark)
    held = read_table(spark, data_dir, "businesses").select(F.array_distinct(clean_pieces("categories")).alias("items"))
    held = held.where(F.size("items") > 0).checkpoint()
    total = held.count()
    # Half a business below the least count, so that rounding can't move it.
    least = (-(-total // FREQUENT_ONE_IN) - 0.5) / max(total, 1)
    sets = FPGrowth(itemsCol="items", minSupport=max(least, 0.0)).fit(held).freqItemsets
    # Every part of a frequent set is frequent, so its own count is in the table too.
    sets = sets.select(F.array_sort("items").alias("items"), "freq").checkpoint()
    rules = sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    rules = rules.join(sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("n_antecedent")), "antecedent")
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("n_consequent"))
    confidence = F.col("freq") / F.col("n_antecedent")
    return rules.join(alone, "consequent").select(
        "antecedent", "consequent", F.col("freq").alias("num_businesses"), (F.col("freq") / F.lit(total)).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("n_consequent") / F.lit(total))).alias("lift"),
    )
