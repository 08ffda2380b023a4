"""The hot-key join equals a plain join, with one key holding a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabulon.operators.skew import hot_key_join, hot_keys


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_join_equals_plain_join(spark, how):
    big = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 101 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string")))
        .alias("k"),
        F.col("id").alias("v"),
    )
    small = spark.createDataFrame([("hot", 1.0)] + [(f"k{i}", float(i)) for i in range(0, 50, 2)], "k string, w double")
    counts = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    assert [r["k"] for r in hot_keys(counts, "k", "n", 4, 100).collect()] == ["hot"]
    ours = hot_key_join(big, small, "k", counts, "n", how, max_hot=4, task_rows=100)
    plain = big.join(small, "k", how).select("k", "v", "w")
    assert ours.columns == ["k", "v", "w"]
    assert ours.exceptAll(plain).count() == 0 and plain.exceptAll(ours).count() == 0


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_hot_key_semi_and_anti_joins(spark, how):
    big = spark.range(2000).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 30).cast("string"))).alias("k"),
        F.col("id").alias("v"),
    )
    small = spark.createDataFrame([("hot",), ("k1",), ("k2",)], "k string")
    counts = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    ours = hot_key_join(big, small, "k", counts, "n", how, max_hot=4, task_rows=100)
    plain = big.join(small, "k", how)
    assert ours.columns == ["k", "v"]
    assert ours.exceptAll(plain).count() == 0 and plain.exceptAll(ours).count() == 0
