"""The most similar sets to each set, without comparing all pairs.

Sets meet through the members they share. A member of very many sets would
produce a pair of sets for each two of them, so such *common* members are kept
out of the pairing: each set carries the short list of those it has, and the
lists of two sets that met otherwise are intersected. What is left are sets that
share common members only. These are handled by their lists: of all sets with
one list, only the smallest can be among the best partners of another, and a
set whose partners are already more similar than its list allows needs none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.operators.graph import attach_by_vertex
from tabulon.operators.ranking import top_per_group
from tabulon.operators.skew import hot_key_join
from tabulon.session import checkpoint_root

# A member of more sets than this doesn't pair them.
PAIRED_SETS = 1000


def _ranked(candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` best partners per item of ``candidates(item, size, other, other_size, num_shared)``."""
    union = F.col("size") + F.col("other_size") - F.col("num_shared")
    scored = candidates.withColumn("similarity", F.col("num_shared") / union)
    return top_per_group(scored, "item", [F.desc("similarity"), F.desc("num_shared"), F.asc("other")], k)


def _common_only(sets: DataFrame, best: DataFrame, k: int) -> DataFrame:
    """Further candidates: partners that share common members only.

    ``sets(item, size, common)``; ``best`` holds the partners found so far.
    """
    sets = sets.where(F.size("common") > 0).withColumn("kind", F.to_json("common")).checkpoint()
    found = best.groupBy("item").agg(F.count(F.lit(1)).alias("n"), F.min("similarity").alias("least"))
    # A partner shares the common members at most, and the union is no smaller than the set.
    full = (F.col("n") == k) & (F.col("least") > F.size("common") / F.col("size"))
    open_ = sets.join(found, "item", "left").where(~F.coalesce(full, F.lit(False))).select(*sets.columns).checkpoint()
    # With equally many shared, smaller sets are more similar; one more than k, as a set isn't its own partner.
    smallest = top_per_group(sets.select("kind", "item", "size"), "kind", ["size", "item"], k + 1, "place").drop("place")
    kinds = sets.select("kind", "common").dropDuplicates(["kind"])
    asked = open_.select("kind", "common").dropDuplicates(["kind"])
    met = asked.select(F.col("kind").alias("asked"), F.explode("common").alias("member")).join(
        kinds.select("kind", F.explode("common").alias("member")), "member"
    )
    shared = met.groupBy("asked", "kind").agg(F.count(F.lit(1)).alias("num_shared"))
    offers = shared.join(smallest, "kind").withColumn("group", F.to_json(F.struct("asked", "num_shared")))
    offers = top_per_group(offers, "group", ["size", "item"], k + 1, "place")
    listed = offers.groupBy(F.col("asked").alias("kind")).agg(
        F.collect_list(F.struct(F.col("item").alias("other"), F.col("size").alias("other_size"), "num_shared")).alias("offers")
    )
    counts = open_.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    pairs = hot_key_join(open_.select("kind", "item", "size"), listed, "kind", counts)
    return pairs.select("item", "size", F.inline("offers")).where("item != other")


def most_similar_sets(members: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most similar other sets for each set of ``members(item, member)``.

    Similarity is the shared members over all members of the two sets. Repeated
    rows count once, rows with a NULL not at all. Output: ``item``, ``rank``
    from 1, ``other``, ``num_shared`` and ``similarity``; ties go to more shared
    members, then to the smaller ``other``. Sets that share nothing aren't partners.
    """
    checkpoint_root(members.sparkSession)
    rows = members.select("item", "member").dropna().distinct().checkpoint()
    degrees = rows.groupBy("member").agg(F.count(F.lit(1)).alias("n_sets")).checkpoint()
    rows = hot_key_join(rows, degrees, "member", degrees, "n_sets").checkpoint()
    is_common = F.col("n_sets") > PAIRED_SETS
    sets = rows.groupBy("item").agg(
        F.count(F.lit(1)).alias("size"), F.array_sort(F.collect_list(F.when(is_common, F.col("member")))).alias("common")
    ).checkpoint()

    paired = rows.where(~is_common & (F.col("n_sets") > 1)).groupBy("member").agg(F.collect_list("item").alias("items"))
    ends = paired.select("items", F.explode("items").alias("a")).select(
        "a", F.explode(F.filter("items", lambda b: b > F.col("a"))).alias("b")
    )
    shared = ends.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    for end in ("a", "b"):
        side = sets.select(F.col("item").alias(end), F.col("size").alias(f"size_{end}"), F.col("common").alias(f"common_{end}"))
        shared = attach_by_vertex(shared, side, end)
    both = shared.select("a", "b", "size_a", "size_b", (F.col("n") + F.size(F.array_intersect("common_a", "common_b"))).alias("num_shared"))
    names = ("item", "other", "size", "other_size", "num_shared")
    candidates = both.toDF(*names).unionByName(both.select("b", "a", "size_b", "size_a", "num_shared").toDF(*names))
    best = _ranked(candidates, k)
    if not degrees.where(is_common).isEmpty():
        best = best.checkpoint()
        more = best.select(*names).unionByName(_common_only(sets, best, k))
        # A pair that also shares other members comes twice; the higher count is right.
        more = more.groupBy("item", "other", "size", "other_size").agg(F.max("num_shared").alias("num_shared"))
        best = _ranked(more, k)
    return best.select("item", "rank", "other", "num_shared", "similarity")
