"""Exploratory analysis of large tables on Apache Spark.

The package is a set of plain functions from DataFrame to DataFrame, grouped by
what they do:

- ``tabulon.sources``: declared schemas of the review-site exports and the
  air-quality monitor table, and Parquet, JSON-lines and CSV readers.
- ``tabulon.functions``: Column expressions (packed lists, tokens, n-grams,
  strict date parsing, safe correlation).
- ``tabulon.operators``: reusable table operators (columns, profiling,
  cleaning, statistics, distributions, ranking, skew-safe joins, graph,
  validation, sketches).
- ``tabulon.plans``: the analysis jobs, each a function of
  ``(spark, data_dir)`` returning a DataFrame, with reference SQL for tests.
- ``tabulon.streaming``: Structured Streaming versions of the counting and
  ingest jobs.
- ``tabulon.catalog``: every job by name; ``python -m tabulon JOB DATA_DIR``
  runs one.

Every operator is built from Spark's own expressions so Catalyst can prune,
push down and plan it; no input rows are collected to the driver.
"""

__version__ = "0.1.0"
