"""Column profiles: types, non-null counts and categorical summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabulon.operators.columns import quoted
from tabulon.operators.stats import value_counts


def profile_columns(df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type, non_null, num_rows)`` per column.

    Types come from the schema; the counts from one aggregate over the table.
    NaN counts as a value.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(quoted(f.name)).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    structs = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_n{i}").cast("bigint").alias("non_null"),
            F.col("_rows").cast("bigint").alias("num_rows"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*structs)))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def profile_categoricals(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``count``, ``unique``, ``top`` and ``freq`` of each text column.

    Missing values are ignored; ``top`` is the most frequent value with ties
    going to the smallest in code-point order. Computed from grouped value
    counts, so a column with many distinct values stays distributed. A column
    with only NULLs reports 0, 0, NULL, NULL.
    """
    names = list(cols) if cols is not None else string_columns(df)
    counts = value_counts(df, names)
    per_col = counts.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.min_by(F.struct(F.col("value"), F.col("n")), F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("_top"),
    )
    spark = df.sparkSession
    all_cols = spark.createDataFrame([(c,) for c in names], "column_name string")
    out = all_cols.join(per_col, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
        F.col("_top.value").alias("top"),
        F.col("_top.n").cast("bigint").alias("freq"),
    )
