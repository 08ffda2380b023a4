"""Write small hand-made tables in the raw layout, for tests of whole jobs."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from tabulon.sources.schemas import TABLES


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write each table as ``<folder>/<name>.parquet`` with its declared schema.

    Rows are dicts; columns they leave out are NULL.
    """
    for name, rows in tables.items():
        schema = TABLES[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
