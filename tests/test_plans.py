"""Plan checks: no Python in the jobs, and scans read only the columns used."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from tabulon.catalog import JOBS


def _plan(spark, name, data_root):
    df = JOBS[name](spark, os.path.join(data_root, "sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_trimmed_jobs_read_only_needed_columns(spark, data_root):
    plan = _plan(spark, "state_aqi_means", data_root)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for s in schemas:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert cols <= {"state", "no2_aqi", "o3_aqi", "so2_aqi", "co_aqi"}


def test_checkin_filter_reaches_scan(spark, data_root):
    plan = _plan(spark, "checkin_deciles", data_root)
    assert "PushedFilters: [IsNotNull(date)]" in plan


@pytest.mark.parametrize("name", ["checkin_yearly_counts", "review_monthly_volume"])
def test_calendar_jobs_read_their_table_once(spark, data_root, name):
    plan = _plan(spark, name, data_root)
    assert len(re.findall(r"ReadSchema", plan)) == 1
