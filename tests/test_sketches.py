"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest

from tabulon.plans import activity, air_quality


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_distinct_tippers_within_bound(spark, data_root, sample):
    d = os.path.join(data_root, sample)
    exact = {r[0]: r[1] for r in activity.business_tipper_counts(spark, d).collect()}
    est = {r[0]: r[1] for r in activity.approx_business_tipper_counts(spark, d).collect()}
    assert exact.keys() == est.keys()
    for k, e in exact.items():
        if e < 10:
            assert abs(est[k] - e) <= 1
        else:
            assert abs(est[k] - e) <= 0.15 * e


def _rank_ok(values, v, q, slack=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    above = sum(1 for x in values if x > v)
    return v in values and below <= (q + slack) * n and above <= (1 - q + slack) * n


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_approx_deciles_rank_error(spark, data_root, sample):
    d = os.path.join(data_root, sample)
    counts = [r["num_checkin"] for r in activity.checkin_counts(spark, d).collect()]
    row = activity.approx_checkin_deciles(spark, d).first()
    for k in range(1, 10):
        assert _rank_ok(counts, row[f"p{k}0"], k / 10)


def test_approx_aqi_quantiles_rank_error(spark, data_root):
    d = os.path.join(data_root, "odd")
    raw = air_quality.raw(spark, d).select("no2_aqi", "o3_aqi", "so2_aqi", "co_aqi").collect()
    row = air_quality.approx_aqi_upper_quantiles(spark, d).first()
    for c in ("no2_aqi", "o3_aqi", "so2_aqi", "co_aqi"):
        values = [r[c] for r in raw if r[c] is not None]
        assert _rank_ok(values, row[f"{c}_q99"], 0.99)
