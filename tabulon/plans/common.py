"""Shared building blocks of the analysis jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabulon.session import input_digest, table_path

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what query ``name`` returns, over views named
    after the raw tables. Used to test the Spark jobs."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def has_reference_sql(name: str) -> bool:
    return os.path.exists(os.path.join(SQL_DIR, f"{name}.sql"))


def write_table(spark: SparkSession, df: DataFrame, name: str, data_dir: str) -> DataFrame:
    """Write ``df``, made from ``data_dir``, as Parquet table ``name`` and read it back.

    Overwrite, not append: writing the same input twice leaves one copy. The
    returned DataFrame reads the written files, which also cuts the lineage.
    """
    path = table_path(spark, "tables", f"{name}-{input_digest(data_dir)}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
