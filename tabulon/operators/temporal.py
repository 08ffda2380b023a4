"""Events in time: what was last known before each, and which form one session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Events of one key are dealt into slices of this many seconds, so that a very
# active key is spread over many tasks.
SLICE_SECONDS = 30 * 86_400


def last_before(events: DataFrame, facts: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``events`` with the latest of ``facts`` strictly before each, for the same key.

    ``events`` has ``key``, ``time`` (without time zone) and further columns.
    ``facts(key, time, value)`` adds ``fact_time`` and ``fact`` (its ``value``);
    of several at that time the smallest value is taken. Both are NULL where no
    fact came before, or ``key`` or ``time`` is NULL.

    A slice holds its own facts, and the last one of all earlier slices, which
    is found among one row per slice.
    """
    def sliced(df: DataFrame) -> DataFrame:
        second = F.unix_seconds(F.col("time").cast("timestamp"))
        return df.withColumn("slice", F.floor(second / slice_seconds))

    known = sliced(facts.dropna(subset=["key", "time"]).groupBy("key", "time").agg(F.min("value").alias("value")))
    rows = sliced(events)
    placed = F.col("key").isNotNull() & F.col("time").isNotNull()
    latest = known.groupBy("key", "slice").agg(F.max(F.struct("time", "value")).alias("last"))
    asked = rows.where(placed).select("key", "slice").distinct().withColumn("last", F.lit(None).cast(latest.schema["last"].dataType))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = latest.unionByName(asked).groupBy("key", "slice").agg(F.max("last").alias("last"))
    carried = slices.withColumn("last", F.last("last", ignorenulls=True).over(earlier)).where(F.col("last").isNotNull())

    fact = F.struct(F.col("time"), F.col("value"))
    event = F.struct(*[F.col(f"`{c}`") for c in events.columns])
    # Events come before facts of the same time, which are no earlier; facts carried over come first.
    timeline = (
        rows.where(placed).select("key", "slice", "time", F.lit(1).alias("turn"), event.alias("event"))
        .unionByName(known.select("key", "slice", "time", F.lit(2).alias("turn"), fact.alias("fact")), allowMissingColumns=True)
        .unionByName(carried.select("key", "slice", "last.time", F.lit(0).alias("turn"), F.col("last").alias("fact")), allowMissingColumns=True)
    )
    so_far = Window.partitionBy("key", "slice").orderBy("time", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = timeline.withColumn("fact", F.last("fact", ignorenulls=True).over(so_far)).where("turn = 1")
    found = found.select("event.*", F.col("fact.time").alias("fact_time"), F.col("fact.value").alias("fact"))
    return found.unionByName(events.where(~placed), allowMissingColumns=True)


def day_parts(events: DataFrame, key: str, item: str, time: str) -> DataFrame:
    """``(key, day, item, n, first, last)``: the events of each calendar day, counted per item."""
    return events.groupBy(key, F.to_date(time).alias("day"), item).agg(
        F.count(F.lit(1)).alias("n"), F.min(time).alias("first"), F.max(time).alias("last")
    )


def sessions(parts: DataFrame, key: str, item: str) -> DataFrame:
    """Longest runs of events of one ``key`` with at most 24 hours from each to the next.

    ``parts`` come from :func:`day_parts`. Events of one calendar day are never
    further apart, so only days need to be put in order, however many events a
    key has. Output: ``key``, ``start``, ``end``, ``n`` events and distinct ``items``.
    """
    days = parts.groupBy(key, "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy(key).orderBy("day")
    gap = F.timestamp_diff("MICROSECOND", F.lag("last").over(in_order), F.col("first"))
    begins = days.withColumn("start", F.when(F.coalesce(gap > 86_400_000_000, F.lit(True)), F.col("first")))
    placed = begins.select(F.col(key).alias("_key"), F.col("day").alias("_day"), F.last("start", ignorenulls=True).over(in_order).alias("start"))
    held = parts.join(placed, parts[key].eqNullSafe(placed["_key"]) & (parts["day"] == placed["_day"]))
    per_item = held.groupBy(key, "start", item).agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    return per_item.groupBy(key, "start").agg(F.max("last").alias("end"), F.sum("n").alias("n"), F.count(item).alias("items"))
