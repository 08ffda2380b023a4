"""Readers round-trip the raw tables; column operators handle awkward names."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tabulon.operators.columns import long_measures, quoted, remove_rows
from tabulon.sources.readers import read_csv, read_json_lines, read_table
from tabulon.sources.schemas import AIR_QUALITY, REVIEWERS


def test_json_lines_round_trip(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    members = read_table(spark, d, "reviewers")
    members.write.json(str(tmp_path / "members"))
    back = read_json_lines(spark, str(tmp_path / "members"), REVIEWERS)
    assert back.exceptAll(members).count() == 0 and members.exceptAll(back).count() == 0


def test_csv_round_trip_keeps_date_text(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    reports = read_table(spark, d, "air_quality")
    reports.write.option("header", True).csv(str(tmp_path / "reports"))
    back = read_csv(spark, str(tmp_path / "reports"), AIR_QUALITY)
    assert dict(back.dtypes)["date"] == "string"
    assert back.exceptAll(reports).count() == 0 and reports.exceptAll(back).count() == 0


def test_awkward_names(spark):
    df = spark.createDataFrame([(1, 2.0, None)], "`NO2 AQI` int, `avg(stars)` double, `0` string")
    rows = long_measures(df, ["NO2 AQI", "0"], {"stars": quoted("avg(stars)")})
    assert rows.columns == ["NO2 AQI", "0", "measure", "value"]
    assert [tuple(r) for r in rows.collect()] == [(1, None, "stars", 2.0)]


def test_remove_rows_by_key(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    unwanted = spark.createDataFrame([(2,), (2,), (None,)], "k int")
    assert sorted(r["v"] for r in remove_rows(df, unwanted, ["k"]).collect()) == ["a", "c"]
    assert remove_rows(df, unwanted, ["k"]).filter(F.col("k").isNull()).count() == 1
