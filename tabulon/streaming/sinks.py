"""Idempotent per-batch sinks and the reads that turn them into current tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tabulon.session import input_digest, table_path

BATCH_COL = "batch_id"
SNAPSHOT_COL = "upto"

# Session setting: after how many new update batches the current table of a
# counting stream is compacted into a snapshot, and its default.
COMPACT_EVERY_CONF = "spark.tabulon.stream.compactEvery"
COMPACT_EVERY = 32


def stream_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder of one job's checkpoint and output for one input location.

    A digest of the input path keeps two inputs from sharing a checkpoint.
    """
    return table_path(spark, "streams", f"{job}-{input_digest(data_dir)}")


def batch_folders(root: str) -> tuple[str, str]:
    """``(output folder, checkpoint folder)`` under ``root``."""
    return os.path.join(root, "batches"), os.path.join(root, "checkpoint")


def batch_folder(folder: str, batch_id: int) -> str:
    """Where :func:`write_batch` puts one micro-batch."""
    return os.path.join(folder, f"{BATCH_COL}={batch_id}")


def write_batch(
    batch: DataFrame, folder: str, batch_id: int, partition_by: str | None = None, mode: str = "overwrite"
) -> None:
    """Write one micro-batch to ``folder/batch_id=<id>``, replacing a replayed one."""
    writer = batch.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(batch_folder(folder, batch_id))


def run_available(
    stream: DataFrame, write: Callable[[DataFrame, int], None], root: str, mode: str = "append"
) -> None:
    """Process everything that has arrived, then stop; resumes from the checkpoint.

    ``mode`` is ``update`` for streaming aggregates (only changed groups
    reach ``write``) and ``append`` otherwise.
    """
    _, checkpoint = batch_folders(root)
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_batches(
    spark: SparkSession, folder: str, schema: StructType, partition_by: str | None = None
) -> DataFrame:
    """All batches written under ``folder``, with ``batch_id``; empty before the first.

    ``partition_by`` must match what :func:`write_batch` was given.
    """
    # An empty placeholder batch makes the folder exist even when no data
    # has arrived yet; "ignore" leaves it alone on later runs.
    write_batch(spark.createDataFrame([], schema), folder, -1, partition_by, mode="ignore")
    fields = [f for f in schema.fields if f.name != partition_by]
    fields.append(StructField(BATCH_COL, LongType(), True))
    if partition_by:
        fields.append(StructField(partition_by, StringType(), True))
    return spark.read.schema(StructType(fields)).option("basePath", folder).parquet(folder)


def latest(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest version of each key among the written batches.

    One aggregate per key with ``max_by`` on the batch id; NULL keys are
    groups like any other.
    """
    values = [c for c in updates.columns if c not in keys and c != BATCH_COL]
    newest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COL)).alias("_v")
    )
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _read_snapshots(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    # An empty placeholder snapshot makes the folder exist before the first one.
    spark.createDataFrame([], schema).write.mode("ignore").parquet(os.path.join(folder, f"{SNAPSHOT_COL}=-1"))
    stored = StructType([*schema.fields, StructField(SNAPSHOT_COL, LongType(), True)])
    return spark.read.schema(stored).option("basePath", folder).parquet(folder)


def current_table(spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The current result of a counting stream: newest version of every key.

    Reads the newest snapshot plus the update batches written after it, so a
    read never goes back over the whole history. When more than
    ``spark.tabulon.stream.compactEvery`` batches have accumulated since the
    snapshot, the current table is written as a new snapshot (a
    deterministic function of the batches it covers, so rewriting it after a
    failure gives the same files).
    """
    updates_dir, _ = batch_folders(root)
    snaps_dir = os.path.join(root, "snapshots")
    every = int(spark.conf.get(COMPACT_EVERY_CONF, str(COMPACT_EVERY)))
    snaps = _read_snapshots(spark, snaps_dir, schema)
    upto = snaps.agg(F.max(SNAPSHOT_COL)).first()[0]
    upto = -1 if upto is None else int(upto)
    newer = read_batches(spark, updates_dir, schema).filter(F.col(BATCH_COL) > upto)
    newest = newer.agg(F.max(BATCH_COL)).first()[0]
    base = snaps.filter(F.col(SNAPSHOT_COL) == upto).withColumnRenamed(SNAPSHOT_COL, BATCH_COL)
    current = latest(base.unionByName(newer), keys)
    if newest is None or int(newest) - upto < every:
        return current
    target = os.path.join(snaps_dir, f"{SNAPSHOT_COL}={int(newest)}")
    current.write.mode("overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target)
