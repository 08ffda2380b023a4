"""Ingest jobs quarantine bad rows with reasons and rewrite idempotently."""

from __future__ import annotations

from tabulon.operators.validate import read_quarantined
from tabulon.plans import ingest
from tabulon.sources.schemas import BUSINESSES, REVIEWS
from tests.tables import write_tables


def test_business_quarantine(spark, tmp_path):
    # Made-up listings: two valid, three broken in different ways.
    rows = [
        {"business_id": "b1", "state": " ct", "stars": 4.5, "is_open": 1, "review_count": 3},
        {"business_id": "b2", "state": None, "stars": None, "is_open": None},
        {"business_id": None, "stars": 3.0},
        {"business_id": "b4", "stars": 4.2},
        {"business_id": "b5", "is_open": 2, "review_count": -1},
    ]
    d = write_tables(spark, str(tmp_path / "in"), {"businesses": rows})
    for _ in range(2):
        valid = ingest.ingest_businesses(spark, d)
        assert sorted(r["business_id"] for r in valid.collect()) == ["b1", "b2"]
    assert valid.filter("business_id = 'b1'").first()["state"] == " ct"
    bad = read_quarantined(spark, ingest.ingested_path(spark, d, "businesses"), BUSINESSES)
    reasons = {r["business_id"]: r["reason"] for r in bad.collect()}
    assert len(reasons) == 3
    assert "business_id is missing" in reasons[None]
    assert "half star" in reasons["b4"]
    assert "is_open" in reasons["b5"] and "review_count is negative" in reasons["b5"]


def test_review_times_and_quarantine(spark, tmp_path):
    # Made-up reviews: one good, one with a bad time, one with fractional stars.
    rows = [
        {"review_id": "r1", "user_id": "u", "business_id": "b", "stars": 5.0, "text": "", "date": "2020-01-02 03:04:05"},
        {"review_id": "r2", "user_id": "u", "business_id": "b", "stars": 4.0, "date": "2020-13-02 03:04:05"},
        {"review_id": "r3", "user_id": "u", "business_id": "b", "stars": 3.5, "date": "2020-01-02 03:04:05"},
    ]
    d = write_tables(spark, str(tmp_path / "in"), {"reviews": rows})
    valid = ingest.ingest_reviews(spark, d).collect()
    assert [r["review_id"] for r in valid] == ["r1"]
    assert valid[0]["text"] == "" and str(valid[0]["review_time"]) == "2020-01-02 03:04:05"
    bad = read_quarantined(spark, ingest.ingested_path(spark, d, "reviews"), REVIEWS).count()
    assert bad == 2


def test_tables_of_two_inputs_stay_apart(spark, tmp_path):
    # Made-up listings in two input folders.
    first = write_tables(spark, str(tmp_path / "a"), {"businesses": [{"business_id": "a"}]})
    second = write_tables(spark, str(tmp_path / "b"), {"businesses": [{"business_id": "b"}]})
    one, two = ingest.ingest_businesses(spark, first), ingest.ingest_businesses(spark, second)
    assert [r["business_id"] for r in one.collect()] == ["a"]
    assert [r["business_id"] for r in two.collect()] == ["b"]
