"""Sorting, positions, equal-count buckets and top-k.

A window with no partition (or a partition holding a third of the table)
moves every row to one task. :func:`dense_positions` instead numbers rows
with a range-partitioned sort:

1. range-partition on the full sort key (group keys first), sort within each
   partition, and tag each row with its partition and its index inside it
   (``monotonically_increasing_id`` encodes both);
2. materialise that with a reliable checkpoint, so a retried task cannot
   renumber rows;
3. count rows per (partition, group) - at most partitions + groups rows - and
   turn the counts into per-partition offsets for each group;
4. position = offset + index within the partition's run of that group.

A hot group is spread over many range partitions, so no task holds it whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.operators.columns import quoted
from tabulon.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [quoted(c) if isinstance(c, str) else c for c in order]


def dense_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    out: str = "position",
    num_partitions: int | None = None,
    total_out: str | None = None,
) -> DataFrame:
    """Add ``out``: 1-based position of each row in ``order`` within its group.

    ``order`` must be a total order within each group (add a unique tiebreak);
    ascending sort keys put NULL first, as Spark does. The result equals
    ``row_number()`` over ``Window.partitionBy(*partition_by).orderBy(*order)``
    without gathering a group into one task. With ``total_out``, the group's
    row count is added too, taken from the same per-partition run counts, so
    no join on the group key alone (which a hot group would skew) is needed.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [quoted(k) for k in partition_by] + _order_cols(order)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    group_cols = [quoted(k) for k in partition_by]
    runs = tagged.groupBy(*group_cols, "_part").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_idx").alias("_first")
    )
    # Rows of the same group in earlier partitions come first.
    w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*group_cols)
    offsets = runs.select(
        *group_cols,
        "_part",
        "_first",
        F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(whole).alias("_group_rows"),
    )
    if partition_by:
        # NULL group keys must match too.
        cond = [tagged["_part"] == offsets["_part"]] + [
            tagged[k].eqNullSafe(offsets[k]) for k in partition_by
        ]
        joined = tagged.join(offsets, on=cond, how="inner").drop(offsets["_part"])
        for k in partition_by:
            joined = joined.drop(offsets[k])
    else:
        # One offset row per partition: bounded by the partition count.
        joined = tagged.join(F.broadcast(offsets), on="_part", how="inner")
    pos = (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("bigint")
    result = joined.withColumn(out, pos)
    if total_out:
        result = result.withColumn(total_out, F.col("_group_rows").cast("bigint"))
    return result.drop("_part", "_idx", "_first", "_offset", "_group_rows")


def ntile_from_position(position: Column, total: Column, n: int) -> Column:
    """Bucket 1..n of a 1-based position among ``total`` rows, as ``ntile(n)``.

    The first ``total mod n`` buckets hold one row more than the rest; with
    fewer rows than buckets the bucket is the position.
    """
    q = F.floor(total / F.lit(n)).cast("bigint")
    m = (total - q * F.lit(n)).cast("bigint")
    big = m * (q + F.lit(1))
    first = F.floor((position - F.lit(1)) / (q + F.lit(1))) + F.lit(1)
    rest = m + F.floor((position - F.lit(1) - big) / F.when(q > 0, q)) + F.lit(1)
    return F.when(position <= big, first).otherwise(rest).cast("int")


def ntile_global(
    df: DataFrame, order: Sequence[str | Column], n: int = 10, out: str = "bucket_number"
) -> DataFrame:
    """Equal-count buckets over the whole table, same result as ``ntile(n)``."""
    ranked = dense_positions(df, order, out="_pos", total_out="_total")
    return ranked.withColumn(out, ntile_from_position(F.col("_pos"), F.col("_total"), n)).drop(
        "_pos", "_total"
    )


def ntile_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int = 10, out: str = "bucket_number"
) -> DataFrame:
    """Equal-count buckets inside each group, same result as ``ntile(n)`` per group.

    Positions and group sizes come from :func:`dense_positions`, so a hot
    group is split over many tasks.
    """
    ranked = dense_positions(df, order, partition_by=keys, out="_pos", total_out="_total")
    return ranked.withColumn(out, ntile_from_position(F.col("_pos"), F.col("_total"), n)).drop(
        "_pos", "_total"
    )


def stable_sort(df: DataFrame, col: str, position: str, out: str = "sorted_position") -> DataFrame:
    """Ascending order of ``col`` with equal values kept in ``position`` order.

    NULL values go last. Adds ``out``, the 1-based place in that order.
    """
    return dense_positions(df, [F.asc_nulls_last(col), F.asc(position)], out=out)


def first_rows(df: DataFrame, n: int, order: Sequence[str | Column], out: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``n``); only those ``n`` rows are then numbered.
    """
    top = df.orderBy(*_order_cols(order)).limit(n)
    w = Window.orderBy(*_order_cols(order))
    return top.withColumn(out, F.row_number().over(w).cast("int"))


def top_per_group(
    df: DataFrame, key: str, order: Sequence[str | Column], k: int, out: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group with their rank 1..k.

    ``row_number() <= k`` plans a per-group limit before the shuffle, so each
    task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(quoted(key)).orderBy(*_order_cols(order))
    return df.withColumn(out, F.row_number().over(w).cast("int")).filter(F.col(out) <= k)
