"""Constant columns, malformed dates, late stream files, and sessions without settings."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tabulon.functions.stats import pearson
from tabulon.operators.sketches import approx_count_distinct_by
from tabulon.operators.stats import correlation_matrix, linear_fit
from tabulon.plans import activity, air_quality
from tabulon.plans.common import reference_sql
from tabulon.session import input_digest
from tabulon.sources.readers import read_csv
from tabulon.streaming import jobs
from tests.oracle import compare_job
from tests.tables import write_tables


def test_constant_columns_have_no_correlation(spark):
    rows = spark.range(333).select(F.lit(7).alias("x"), (F.col("id") % 10).alias("y")).repartition(4)
    assert rows.agg(pearson("x", "y")).first()[0] is None
    found = {(r["col_x"], r["col_y"]): r["r"] for r in correlation_matrix(rows, ["x", "y"]).collect()}
    assert found == {("x", "x"): None, ("x", "y"): None, ("y", "x"): None, ("y", "y"): 1.0}
    assert tuple(linear_fit(rows, "y", "x").first()) == (333, None, None, None)


def test_equal_stars_have_no_deviation(spark, tmp_path):
    # Made-up listings of one state, all with the same rating.
    rows = [{"business_id": str(i), "state": "CT", "stars": 3.5} for i in range(333)]
    d = write_tables(spark, str(tmp_path), {"businesses": rows})
    for job in (activity.state_star_stats, activity.state_code_star_stats):
        assert job(spark, d).first()["stddev_stars"] == 0.0


@pytest.mark.parametrize("day", ["2001-2-3", "2001-02-30"])
def test_malformed_dates_fail_every_action(spark, tmp_path, day):
    d = write_tables(spark, str(tmp_path), {"air_quality": [{"date": day}]})  # made up to be malformed
    for action in ("collect", "count"):
        with pytest.raises(Exception, match="date does not match"):
            getattr(air_quality.parse_measurement_dates(spark, d), action)()


def test_small_sets_are_counted_within_bounds(spark):
    pairs = spark.range(0, 60_000 * 12).selectExpr("id % 60000 AS b", "id DIV 60000 AS u").where("b % 2 = 0 OR u < 9")
    counts = approx_count_distinct_by(pairs, ["b"], "u", "n")
    assert counts.where("abs(n - CASE WHEN b % 2 = 0 THEN 12 ELSE 9 END) > 0.15 * n OR (b % 2 = 1 AND abs(n - 9) > 1)").count() == 0


def test_stream_reads_old_files_and_its_own_table_only(spark, tmp_path):
    # Made-up tips in a first file, a late one with an old time, and a sibling folder.
    def deliver(folder, name, n):
        write_tables(spark, str(tmp_path / name), {"tips": [{"business_id": "b", "user_id": f"{name}{i}"} for i in range(n)]})
        os.makedirs(tmp_path / "in" / folder, exist_ok=True)
        part = next((tmp_path / name).rglob("part-*.parquet"))
        target = tmp_path / "in" / folder / f"{name}.parquet"
        target.write_bytes(part.read_bytes())
        return target

    deliver("tips.parquet", "first", 3)
    deliver("tips.parquet_backup", "sibling", 4)
    source = str(tmp_path / "in")
    assert jobs.tip_stream_business_counts(spark, source).first()["num_tips"] == 3
    late = deliver("tips.parquet", "late", 2)
    os.utime(late, (1e9, 1e9))
    assert jobs.tip_stream_business_counts(spark, source).first()["num_tips"] == 5


def test_outputs_are_named_by_input_alone(monkeypatch, tmp_path):
    before = input_digest("s3://b/x")
    monkeypatch.chdir(tmp_path)
    assert input_digest("s3://b/x/") == before != input_digest("s3://b/y")


def test_csv_keeps_quoted_line_breaks(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,b\n"one\ntwo, ""three""",1\n,2\n')
    rows = read_csv(spark, str(tmp_path / "x.csv"), "a string, b int").collect()
    assert [tuple(r) for r in rows] == [('one\ntwo, "three"', 1), (None, 2)]


def test_session_without_settings(data_root):
    code = (
        "import sys; from pyspark.sql import SparkSession; from tabulon.catalog import JOBS\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').config('spark.sql.shuffle.partitions', 2).getOrCreate()\n"
        "for n in ('checkin_sorted_positions', 'ingest_tips', 'friend_lister_correlation'): assert JOBS[n](s, sys.argv[1]).count()"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", code, os.path.join(data_root, "sf0.001")], check=True, cwd=root, timeout=300)


def test_cleaning_without_repeated_reports(spark, data_root):
    def job(spark, data_dir):
        return air_quality.clean_measurements_frame(air_quality.raw(spark, data_dir), dedupe=True)

    sql = reference_sql("clean_measurements").replace("f AS (SELECT date", "f AS (SELECT DISTINCT date")
    assert "DISTINCT" in sql
    compare_job(spark, job, "", os.path.join(data_root, "odd"), sql)
