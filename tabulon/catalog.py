"""Catalog of the analysis jobs by name.

Every job is a function of ``(spark, data_dir)`` returning a DataFrame; the
catalog lets tools and tests run a job by name, as in
``python -m tabulon <job> <data_dir>``.
"""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction, signature
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tabulon.plans import activity, air_quality, friends, ingest, ratings, relations, text
from tabulon.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

# Tables that jobs share; they take the same arguments but aren't jobs.
SHARED = {"raw", "trimmed", "complete_trimmed"}


def _jobs_of(module: ModuleType) -> dict[str, Job]:
    found = {}
    for name, job in vars(module).items():
        if isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_") and name not in SHARED:
            # Further arguments of a job have defaults.
            needed = [p.name for p in signature(job).parameters.values() if p.default is p.empty]
            if needed == ["spark", "data_dir"]:
                found[name] = job
    return found


# Every public function of (spark, data_dir) in these modules is a job.
JOBS: dict[str, Job] = {
    name: job
    for module in (air_quality, ingest, activity, ratings, relations, text, friends, streams)
    for name, job in _jobs_of(module).items()
}
