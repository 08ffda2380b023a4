"""Every job with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from tabulon.catalog import JOBS
from tabulon.plans.common import has_reference_sql, reference_sql
from tests.oracle import compare_job

WITH_SQL = sorted(n for n in JOBS if has_reference_sql(n))


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql(spark, data_root, name, sample):
    compare_job(spark, JOBS[name], name, os.path.join(data_root, sample), reference_sql(name))
