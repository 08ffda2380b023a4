"""Row validation with a quarantine for rejected rows.

Rules are named predicates that a good row satisfies; a NULL result counts
as a failure. Each row gets the names of the rules it breaks, and the table
is written once, partitioned by status, so valid and rejected rows come from
a single scan of the input:

``<root>/status=valid/`` holds the accepted rows and
``<root>/status=quarantined/`` the rejected ones with their ``reason``.

The write overwrites the whole folder, so running the job again on the same
input leaves one copy of each row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

STATUS_COL = "status"
REASON_COL = "reason"
VALID = "valid"
QUARANTINED = "quarantined"


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """``'; '``-joined names of the rules a row breaks; ``''`` when none."""
    flags = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return F.concat_ws("; ", *flags)


def tag_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``reason`` (NULL for valid rows) and ``status``.

    Helper columns whose names start with ``_`` may feed the rules; they are
    not kept.
    """
    reason = failed_rules(rules)
    return df.withColumn("_why", reason).select(
        *[c for c in df.columns if not c.startswith("_")],
        F.when(F.col("_why") != "", F.col("_why")).alias(REASON_COL),
        F.when(F.col("_why") == "", F.lit(VALID)).otherwise(F.lit(QUARANTINED)).alias(STATUS_COL),
    )


def write_validated(df: DataFrame, rules: Mapping[str, Column], path: str) -> None:
    """Validate ``df`` and write valid and quarantined rows under ``path``."""
    tag_rows(df, rules).write.mode("overwrite").partitionBy(STATUS_COL).parquet(path)


def _stored_schema(schema: StructType) -> StructType:
    return StructType(
        [*schema.fields, StructField(REASON_COL, StringType(), True), StructField(STATUS_COL, StringType(), True)]
    )


def read_valid(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Accepted rows written by :func:`write_validated`, with ``schema``'s columns."""
    stored = spark.read.schema(_stored_schema(schema)).parquet(path)
    return stored.filter(F.col(STATUS_COL) == VALID).select(*[f.name for f in schema.fields])


def read_quarantined(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rejected rows written by :func:`write_validated`, with their ``reason``."""
    stored = spark.read.schema(_stored_schema(schema)).parquet(path)
    return stored.filter(F.col(STATUS_COL) == QUARANTINED).select(
        *[f.name for f in schema.fields], REASON_COL
    )
