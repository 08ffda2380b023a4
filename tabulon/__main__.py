"""Run one job by name and print its first rows: ``python -m tabulon JOB DATA_DIR [ROWS]``."""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from tabulon.catalog import JOBS


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in JOBS:
        print("usage: python -m tabulon JOB DATA_DIR [ROWS]\njobs: " + ", ".join(sorted(JOBS)))
        return 2
    rows = int(argv[2]) if len(argv) > 2 else 20
    spark = SparkSession.builder.appName(f"tabulon {argv[0]}").getOrCreate()
    JOBS[argv[0]](spark, argv[1]).show(rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
