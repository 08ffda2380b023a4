"""Streaming jobs: arbitrary batches, late files and restarts give the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabulon.plans import activity
from tabulon.streaming import jobs


def _split_into_files(spark, src_dir, dst_dir, name, parts):
    """Copy table ``name`` into ``parts`` files; return them in arrival order."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    staged = os.path.join(dst_dir, "staged")
    df.repartition(parts).write.mode("overwrite").parquet(staged)
    return _parquet_files(staged)


def _parquet_files(folder):
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def _deliver(files, table_dir, upto):
    os.makedirs(table_dir, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(table_dir, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)


def test_review_id_kept_once_across_batches(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    reviews = spark.read.parquet(os.path.join(src, "reviews.parquet"))
    data_dir = str(tmp_path / "data")
    table_dir = os.path.join(data_dir, "reviews.parquet")
    reviews.write.mode("overwrite").parquet(str(tmp_path / "first"))
    _deliver(_parquet_files(str(tmp_path / "first")), table_dir, 100)
    first = jobs.review_stream_ingest(spark, data_dir).count()
    assert first > 0
    # The same reviews arrive again, later, with their text changed.
    reviews.withColumn("text", F.lit("resent")).write.mode("overwrite").parquet(str(tmp_path / "again"))
    _deliver(_parquet_files(str(tmp_path / "again")), table_dir, 100)
    out = jobs.review_stream_ingest(spark, data_dir)
    assert out.count() == first == out.select("review_id").distinct().count()
    assert out.filter(F.col("text") == "resent").count() == 0


def test_checkin_stream_matches_batch_job(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    got = sorted(tuple(r) for r in jobs.checkin_stream_counts(spark, d).collect())
    want = sorted(tuple(r) for r in activity.checkin_counts(spark, d).collect())
    assert got == want


def test_replayed_batch_replaces_its_folder(spark, tmp_path):
    from tabulon.streaming.sinks import current_table, write_batch

    root = str(tmp_path / "job")
    updates = os.path.join(root, "batches")
    first = spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long")
    write_batch(first, updates, 0)
    write_batch(first, updates, 0)  # the same batch again, as after a failure
    second = spark.createDataFrame([("a", 3)], "k string, n long")
    write_batch(second, updates, 1)
    got = sorted(tuple(r) for r in current_table(spark, root, first.schema, ["k"]).collect())
    assert got == [("a", 3), ("b", 1)]


def test_stream_quarantine_keeps_rejected_reviews(spark, tmp_path):
    from tests.tables import write_tables

    # Made-up reviews: one good, one with half a star, one without a time.
    rows = [
        {"review_id": "r1", "user_id": "u", "business_id": "b", "stars": 4.0, "date": "2020-01-02 03:04:05"},
        {"review_id": "r2", "user_id": "u", "business_id": "b", "stars": 4.5, "date": "2020-01-02 03:04:05"},
        {"review_id": "r3", "user_id": "u", "business_id": "b", "stars": 2.0, "date": None},
    ]
    d = write_tables(spark, str(tmp_path / "data"), {"reviews": rows})
    assert [r["review_id"] for r in jobs.review_stream_ingest(spark, d).collect()] == ["r1"]
    bad = {r["review_id"]: r["reason"] for r in jobs.stream_quarantine(spark, "review_stream_ingest", d).collect()}
    assert set(bad) == {"r2", "r3"}
    assert "stars" in bad["r2"] and "date" in bad["r3"]
