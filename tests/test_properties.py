"""Property tests on generated tables (few examples each: every one runs Spark jobs)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabulon.operators.clean import drop_duplicate_rows, duplicate_rows
from tabulon.operators.distributions import histogram
from tabulon.operators.ranking import ntile_global
from tabulon.operators.stats import correlation_matrix

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

small_ints = st.one_of(st.none(), st.integers(min_value=-5, max_value=5))
rows = st.lists(st.tuples(small_ints, small_ints), min_size=0, max_size=40)


@SETTINGS
@given(rows)
def test_distinct_plus_duplicates_is_input(spark, data):
    df = spark.createDataFrame(data, "a int, b int")
    assert drop_duplicate_rows(df).count() + duplicate_rows(df).count() == len(data)
    assert duplicate_rows(drop_duplicate_rows(df)).count() == 0


@SETTINGS
@given(rows, st.integers(min_value=1, max_value=12))
def test_histogram_counts_sum_to_non_null(spark, data, bins):
    df = spark.createDataFrame(data, "a int, b int")
    out = histogram(df, ["a", "b"], bins).groupBy("measure").agg(F.sum("n").alias("s"), F.count("*").alias("k"))
    got = {r["measure"]: (r["s"], r["k"]) for r in out.collect()}
    for i, c in enumerate(["a", "b"]):
        non_null = sum(1 for r in data if r[i] is not None)
        if non_null:
            assert got[c] == (non_null, bins)
        else:
            assert c not in got


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=3), min_size=1, max_size=60), st.integers(min_value=1, max_value=7))
def test_bucket_sizes_differ_by_at_most_one(spark, values, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int").repartition(parts)
    sizes = [r["count"] for r in ntile_global(df, ["v", "id"], 10).groupBy("bucket_number").count().collect()]
    assert sum(sizes) == len(values)
    assert max(sizes) - min(sizes) <= 1


@SETTINGS
@given(st.lists(st.tuples(st.floats(-10, 10), st.floats(-10, 10), st.one_of(st.none(), st.floats(-10, 10))), max_size=30))
def test_correlation_matrix_is_symmetric(spark, data):
    df = spark.createDataFrame(data, "x double, y double, z double")
    r = {(row["col_x"], row["col_y"]): row["r"] for row in correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert len(r) == 9
    for (a, b), v in r.items():
        assert v == r[(b, a)]
        if v is not None:
            assert -1.0 - 1e-9 <= v <= 1.0 + 1e-9


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 4), st.one_of(st.none(), st.sampled_from([1.0, 1.5, 2.0, 4.0, 5.0]))), min_size=1, max_size=50))
def test_merged_moments_equal_direct_statistics(spark, data):
    import math

    from tabulon.operators.stats import merge_moments, moment_parts

    df = spark.createDataFrame(data, "g int, part int, x double")
    merged = merge_moments(moment_parts(df, ["g", "part"], "x").drop("part"), ["g"])
    got = {r["g"]: (r["num_rows"], r["mean"], r["stddev"]) for r in merged.collect()}
    want = {
        r["g"]: (r["n"], r["m"], r["s"])
        for r in df.groupBy("g").agg(F.count("*").alias("n"), F.avg("x").alias("m"), F.stddev_samp("x").alias("s")).collect()
    }
    assert got.keys() == want.keys()
    for g, (n, m, sd) in want.items():
        gn, gm, gsd = got[g]
        assert gn == n
        for a, b in ((gm, m), (gsd, sd)):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
