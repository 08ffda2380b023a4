"""Hand-checked small cases for the operators and jobs, including edge cases."""

from __future__ import annotations

import datetime
import math
import re

import pytest
from pyspark.sql import functions as F

from tabulon.functions.lists import raw_pieces
from tabulon.functions.stats import pearson
from tabulon.functions.text import ngrams, word_tokens
from tabulon.operators.clean import duplicate_rows, impute_mean, impute_mode, trim_upper_quantile
from tabulon.operators.distributions import box_outliers, box_stats, histogram
from tabulon.operators.profile import profile_categoricals
from tabulon.operators.ranking import ntile_global, stable_sort
from tabulon.operators.stats import percentiles, resample_yearly
from tabulon.plans import activity, text
from tests.tables import write_tables


def test_state_star_stats_small_groups(spark, tmp_path):
    # Ratings chosen so the per-state mean and sample deviation are easy to check.
    groups = {
        "OR": [2.5],
        "BC": [1.5, 1.5],
        "NE": [1.5, 4.0],
        "CT": [4.0, 5.0],
        "VT": [3.0, 5.0],
        "WA": [1.0, 2.0, 2.5, 4.0, 4.5],
        "AL": [2.5, 4.0, 5.0],
    }
    rows = [
        {"business_id": f"{s}{i}", "state": s, "stars": v}
        for s, vals in groups.items()
        for i, v in enumerate(vals)
    ]
    rows.append({"business_id": "x1", "state": None, "stars": None})
    rows.append({"business_id": "x2", "state": " wa", "stars": 3.0})
    d = write_tables(spark, str(tmp_path), {"businesses": rows})
    got = {r["state"]: r for r in activity.state_star_stats(spark, d).collect()}
    assert got["OR"]["avg_stars"] == 2.5 and got["OR"]["stddev_stars"] is None
    assert got["BC"]["stddev_stars"] == 0.0
    assert math.isclose(got["NE"]["stddev_stars"], 1.767767, rel_tol=1e-6)
    assert math.isclose(got["WA"]["avg_stars"], 2.8) and math.isclose(got["WA"]["stddev_stars"], 1.440486, rel_tol=1e-6)
    assert math.isclose(got["AL"]["avg_stars"], 3.833333, rel_tol=1e-6)
    assert got[None]["avg_stars"] is None
    assert got[" wa"]["avg_stars"] == 3.0


def _friend_graph(spark, tmp_path):
    # A tiny made-up member table: 'b, c' keeps a leading space on ' c'.
    rows = [
        {"user_id": "a", "friends": "b, c", "average_stars": 4.0},
        {"user_id": "b", "friends": "a, c, x", "average_stars": 2.0},
        {"user_id": "c", "friends": "a", "average_stars": 3.0},
        {"user_id": "d", "friends": "None", "average_stars": 5.0},
        {"user_id": "e", "friends": None, "average_stars": 1.0},
        {"user_id": "f", "friends": "c", "average_stars": 1.0},
    ]
    return write_tables(spark, str(tmp_path), {"reviewers": rows})


def test_categorical_profile_and_mode_fill(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "b", "a", "c", None]], "v string")
    row = profile_categoricals(df, ["v"]).first()
    assert (row["count"], row["unique"], row["top"], row["freq"]) == (5, 3, "a", 2)
    filled = [r["v"] for r in impute_mode(df, ["v"]).collect()]
    assert sorted(filled) == ["a", "a", "a", "b", "b", "c"]
    empty = spark.createDataFrame([(None,), (None,)], "v string")
    row = profile_categoricals(empty, ["v"]).first()
    assert (row["count"], row["unique"], row["top"], row["freq"]) == (0, 0, None, None)


def test_mean_fill_keeps_fraction(spark):
    df = spark.createDataFrame([(2000,), (2001,), (None,)], "year bigint")
    vals = sorted(r["year"] for r in impute_mean(df, ["year"]).collect())
    assert vals == [2000.0, 2000.5, 2001.0]


def test_duplicates_count_null_as_equal(spark):
    df = spark.createDataFrame([(1, None)] * 3 + [(2, 3)], "a int, b int")
    assert [tuple(r) for r in duplicate_rows(df).collect()] == [(1, None), (1, None)]


def test_trim_uses_untrimmed_thresholds(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (None, None)], "x int, y int")
    kept = sorted((r["x"], r["y"]) for r in trim_upper_quantile(df, ["x", "y"], 0.75).collect() if r["x"] is not None)
    assert kept == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert trim_upper_quantile(df, ["x", "y"], 0.75).count() == 5


def test_exact_percentiles_interpolate(spark):
    df = spark.createDataFrame([(v,) for v in [1, 1, 1, 5, 9, 9]], "v int")
    row = percentiles(df, "v", [0.25, 0.5, 0.99]).first()
    assert [row["p25"], row["p50"], row["p99"]] == [1.0, 3.0, 9.0]


def test_pearson_skips_incomplete_pairs_and_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (4.0, None)], "x double, y double")
    assert math.isclose(df.agg(pearson("x", "y").alias("r")).first()["r"], 1.0)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert const.agg(pearson("x", "y").alias("r")).first()["r"] is None


def test_yearly_resample_fills_empty_years(spark):
    df = spark.createDataFrame(
        [(datetime.date(2000, 1, 1), 1.0), (datetime.date(2000, 12, 31), 3.0), (datetime.date(2002, 6, 1), 5.0)],
        "d date, v double",
    )
    got = [(r["period_end"], r["v_mean"]) for r in resample_yearly(df, "d", ["v"]).orderBy("period_end").collect()]
    assert got == [
        (datetime.date(2000, 12, 31), 2.0),
        (datetime.date(2001, 12, 31), None),
        (datetime.date(2002, 12, 31), 5.0),
    ]


def test_global_buckets_sizes(spark):
    df = spark.range(23).select(F.col("id").alias("k"))
    sizes = ntile_global(df, ["k"], 10).groupBy("bucket_number").count().orderBy("bucket_number")
    assert [r["count"] for r in sizes.collect()] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]


def test_stable_sort_keeps_input_order_of_equal_values(spark):
    df = spark.createDataFrame([(2, 0), (1, 1), (2, 2), (1, 3)], "v int, pos int")
    out = stable_sort(df, "v", "pos").orderBy("sorted_position")
    assert [r["pos"] for r in out.collect()] == [1, 3, 0, 2]


def test_ngrams_clauses_words_and_null(spark):
    df = spark.createDataFrame([("a,b,c,d,e,f",), ("a b c d e f",), (None,), ("  x  y ",)], "t string")
    got = df.select(
        ngrams(raw_pieces("t"), 5).alias("c"), ngrams(word_tokens("t"), 5).alias("w"), word_tokens("t").alias("tok")
    ).collect()
    assert got[0]["c"] == ["a b c d e", "b c d e f"]
    assert got[1]["c"] == []
    assert got[1]["w"] == ["a b c d e", "b c d e f"]
    assert got[2]["c"] == [] and got[2]["w"] == []
    assert got[3]["tok"] == ["x", "y"]


def test_top_ngrams_tasks_grow_with_the_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text, "TASK_CHARS", 100)
    for size, tasks in ((20, 3), (40, 5)):
        reviews = [{"review_id": str(i), "text": "A b c d e f"} for i in range(size)] + [{"review_id": "none"}]
        top = text.top_review_word_ngrams(spark, write_tables(spark, str(tmp_path / str(size)), {"reviews": reviews}))
        assert [tuple(r) for r in top.collect()] == [(1, "a b c d e", size), (2, "b c d e f", size)]
        plan = top._jdf.queryExecution().toString()
        assert set(re.findall(r"hashpartitioning\((?:ngram|_slice)#\w+, (\d+)\)", plan)) == {str(tasks)}


def test_histogram_edges(spark):
    df = spark.createDataFrame([(v,) for v in list(range(11)) + [None]], "v int")
    counts = [r["n"] for r in histogram(df, ["v"], 10).orderBy("bin").collect()]
    assert counts == [1] * 9 + [2]
    const = spark.createDataFrame([(7,), (7,), (7,)], "v int")
    rows = histogram(const, ["v"], 10).orderBy("bin").collect()
    assert rows[0]["lo"] == 6.5 and rows[-1]["hi"] == 7.5
    assert [r["n"] for r in rows] == [0] * 5 + [3] + [0] * 4


@pytest.mark.parametrize(
    "values, quartiles, whiskers, outliers",
    [
        ([1, 2, 3, 4, 100], (2.0, 3.0, 4.0), (1.0, 4.0), 1),
        ([0, 0, 0, 100], (0.0, 0.0, 25.0), (0.0, 25.0), 1),
    ],
)
def test_box_stats(spark, values, quartiles, whiskers, outliers):
    df = spark.createDataFrame([(1, v) for v in values], "g int, v int")
    row = box_stats(df, "g", ["v"]).first()
    assert (row["q1"], row["median"], row["q3"]) == quartiles
    assert (row["whisker_low"], row["whisker_high"]) == whiskers
    assert row["num_outliers"] == outliers
    assert box_outliers(df, "g", ["v"]).first()["value"] == 100


def test_checkin_counts_pieces(spark, tmp_path):
    rows = [
        {"business_id": "b1", "date": "d1, d1, d2"},
        {"business_id": "b2", "date": ""},
        {"business_id": "b3", "date": None},
        {"business_id": "b1", "date": "d3"},
    ]
    d = write_tables(spark, str(tmp_path), {"checkins": rows})
    got = {r["business_id"]: r["num_checkin"] for r in activity.checkin_counts(spark, d).collect()}
    assert got == {"b1": 4, "b2": 1}


def test_scatter_grid(spark):
    from tabulon.operators.distributions import scatter_counts

    df = spark.createDataFrame([(0, 0), (10, 10), (10, 10), (5, None), (4, 6)], "x int, y int")
    cells = {(r["x_bin"], r["y_bin"]): r["n"] for r in scatter_counts(df, "x", "y", bins=2).collect()}
    assert cells == {(0, 0): 1, (1, 1): 2, (0, 1): 1}


def test_sorted_checkin_times_keep_repeats(spark, tmp_path):
    d = write_tables(spark, str(tmp_path), {"checkins": [{"business_id": "b", "date": "2020-03-01, 2019-01-01, 2020-03-01"}]})
    assert activity.sorted_checkin_times(spark, d).first()["times"] == ["2019-01-01", "2020-03-01", "2020-03-01"]


def test_duplicates_of_a_hot_row_are_spread_in_chunks(spark):
    from tabulon.operators.clean import duplicate_rows as dups

    df = spark.range(2500).select((F.col("id") % 2).alias("a")).union(spark.createDataFrame([(7,)], "a long"))
    got = dups(df, copies_per_chunk=100).groupBy("a").count().orderBy("a").collect()
    assert [(r["a"], r["count"]) for r in got] == [(0, 1249), (1, 1249)]
