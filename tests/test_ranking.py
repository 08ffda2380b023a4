"""Distributed positions and buckets equal Spark's single-partition windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabulon.operators.ranking import dense_positions, ntile_global, ntile_within


def _skewed(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One group holds about a third of the rows; values are heavily tied.
        g = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"g{rng.randint(0, 40)}")
        rows.append((f"id{i:05d}", g, rng.randint(0, 20)))
    return spark.createDataFrame(rows, "id string, g string, v int")


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_global_ntile_matches_window(spark, parts):
    df = _skewed(spark).repartition(parts)
    ours = ntile_global(df, ["v", "id"], 10, "b").select("id", "b")
    ref = df.select("id", F.ntile(10).over(Window.orderBy("v", "id")).alias("b"))
    assert ours.exceptAll(ref).count() == 0 and ref.exceptAll(ours).count() == 0


def test_grouped_ntile_and_positions_match_window(spark):
    df = _skewed(spark).repartition(5)
    w = Window.partitionBy("g").orderBy("v", "id")
    ours = ntile_within(df, ["g"], ["v", "id"], 10, "b").select("id", "b")
    ref = df.select("id", F.ntile(10).over(w).alias("b"))
    assert ours.exceptAll(ref).count() == 0 and ref.exceptAll(ours).count() == 0
    pos = dense_positions(df, ["v", "id"], partition_by=["g"], out="p").select("id", "p")
    ref_pos = df.select("id", F.row_number().over(w).cast("bigint").alias("p"))
    assert pos.exceptAll(ref_pos).count() == 0 and ref_pos.exceptAll(pos).count() == 0


def test_fewer_rows_than_buckets(spark):
    df = spark.range(4).select(F.col("id").alias("k"))
    got = sorted((r["k"], r["bucket_number"]) for r in ntile_global(df, ["k"], 10).collect())
    assert got == [(0, 1), (1, 2), (2, 3), (3, 4)]
