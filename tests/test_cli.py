"""The command-line runner lists jobs and shows a job's rows."""

from __future__ import annotations

import os

from tabulon.__main__ import main


def test_lists_jobs_without_arguments(capsys):
    assert main([]) == 2
    assert "state_aqi_means" in capsys.readouterr().out


def test_runs_a_job(spark, data_root, capsys):
    assert main(["state_star_stats", os.path.join(data_root, "sf0.001"), "3"]) == 0
    out = capsys.readouterr().out
    assert "avg_stars" in out and "stddev_stars" in out
