"""Readers for the raw tables and for the text formats the exports arrive in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabulon.sources.schemas import TABLES


def table_file(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables with its declared schema.

    Parquet column pruning and filter pushdown apply to whatever the caller
    selects and filters afterwards.
    """
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_file(data_dir, name))


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read JSON lines (one object per line).

    With a schema there is no inference pass over the files; without one Spark
    infers it, which costs an extra scan.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV with a header row; an empty field is missing.

    A quoted field may hold commas, doubled quotes and line breaks. Pass a
    schema to keep date columns as text and to avoid the inference scan; a
    value that doesn't fit it fails the query.
    """
    reader = spark.read.options(header=True, escape='"', multiLine=True, mode="FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
