"""Structured Streaming jobs over the raw tables.

Each job reads its table as a file stream (at most
``spark.tabulon.stream.filesPerBatch`` new files per micro-batch, so late
files simply arrive in later batches), keeps its state
in Spark's state store under a checkpoint folder, and runs with the
``availableNow`` trigger: it processes everything that has arrived, in as
many batches as that takes, and stops. Calling the job again resumes from
the checkpoint and processes only new files, so a stop and restart neither
loses nor repeats rows.

Results are written by ``foreachBatch`` into one folder per batch id,
overwritten when a batch is replayed after a failure; that makes the sink
idempotent and the pipeline exactly-once end to end.

- Counting jobs keep running aggregates in the state store (update mode)
  and write only the groups a batch changed. The current result is the
  newest version of each group, read from a periodic snapshot plus the
  batches after it (:func:`tabulon.streaming.sinks.current_table`).
- Ingest jobs validate rows, drop repeats with streaming de-duplication
  (its state remembers every key seen, however late a copy arrives), and
  write accepted and quarantined rows in one pass.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabulon.functions.dates import try_date, try_timestamp_ntz
from tabulon.functions.lists import count_raw_pieces
from tabulon.operators.temporal import day_parts, sessions
from tabulon.operators.validate import QUARANTINED, REASON_COL, STATUS_COL, VALID, tag_rows
from tabulon.plans.ingest import MEASUREMENT_TABLE, REVIEW_TABLE, measurement_rules, review_rules
from tabulon.sources.readers import table_file
from tabulon.sources.schemas import AQI_COLUMNS, TABLES
from tabulon.streaming.sinks import (
    batch_folder,
    batch_folders,
    current_table,
    read_batches,
    run_available,
    stream_root,
    write_batch,
)

# Session setting for the number of new files taken per micro-batch, and its
# default: large enough that a table of many files is not read in thousands
# of tiny batches, small enough to bound one batch's state updates.
FILES_PER_BATCH_CONF = "spark.tabulon.stream.filesPerBatch"
FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` under ``data_dir`` as a file stream with its declared schema.

    The pattern matches this table alone, whether it is one file or a folder
    of files; files added later are picked up by the next run, however old
    their modification time is.
    """
    files_per_batch = int(spark.conf.get(FILES_PER_BATCH_CONF, str(FILES_PER_BATCH)))
    return (
        spark.readStream.schema(TABLES[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(re.sub(r"t$", "[t]", table_file(data_dir, name)))
    )


def _upsert_job(
    spark: SparkSession, data_dir: str, job: str, aggregated: DataFrame, keys: list[str]
) -> DataFrame:
    """Run a streaming aggregate in update mode and return the current result."""
    root = stream_root(spark, job, data_dir)
    updates, _ = batch_folders(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates, batch_id)

    run_available(aggregated, write, root, mode="update")
    return current_table(spark, root, aggregated.schema, keys)


def tip_stream_business_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: tips and distinct tipping members, kept current as tips stream in.

    The state holds a running count per (business, member) pair, so no set
    of members is ever held per business and a heavily tipped business is
    spread over many state partitions. The per-business result is the sum
    and the number of pairs over the newest pair counts.
    """
    tips = read_stream(spark, data_dir, "tips")
    pairs = tips.groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("num_tips"))
    current = _upsert_job(spark, data_dir, "tip_stream_business_counts", pairs, ["business_id", "user_id"])
    return current.groupBy("business_id").agg(
        F.sum("num_tips").cast("bigint").alias("num_tips"),
        F.count("user_id").cast("bigint").alias("num_user_tipped"),
    )


def checkin_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: check-in entries, kept current as check-in rows stream in."""
    rows = read_stream(spark, data_dir, "checkins").filter(F.col("date").isNotNull())
    counts = rows.groupBy("business_id").agg(F.sum(count_raw_pieces("date")).cast("bigint").alias("num_checkin"))
    return _upsert_job(spark, data_dir, "checkin_stream_counts", counts, ["business_id"])


def air_quality_stream_state_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running row count and mean AQIs per (state, year); late reports update old groups."""
    reports = read_stream(spark, data_dir, "air_quality").filter(
        F.col("state").isNotNull() & F.col("year").isNotNull()
    )
    means = reports.groupBy("state", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        *[F.avg(c).cast("double").alias(f"{c}_mean") for c in AQI_COLUMNS],
    )
    return _upsert_job(spark, data_dir, "air_quality_stream_state_year_means", means, ["state", "year"])


def tip_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's sessions of tips, kept current as tips arrive in any order.

    A session is a longest run of tips with at most 24 hours from each to the
    next. A tip delivered again counts once, however late. The state holds one
    row per member, day and business. After each batch, the sessions of the
    members in it are made anew from these rows, so a late tip extends or joins
    sessions, and replace the old ones; other members' stay as they are.
    """
    root = stream_root(spark, "tip_sessions_stream", data_dir)
    parts_dir, table_dir = batch_folders(root)[0], os.path.join(root, "sessions")
    arrivals = read_stream(spark, data_dir, "tip_arrivals").withColumn("time", try_timestamp_ntz("date"))
    arrivals = arrivals.dropna(subset=["user_id", "time"]).dropDuplicates(["user_id", "business_id", "time", "compliment_count"])
    parts = day_parts(arrivals, "user_id", "business_id", "time")

    def update(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, parts_dir, batch_id)
        known = current_table(batch.sparkSession, root, parts.schema, ["user_id", "day", "business_id"])
        changed = batch.sparkSession.read.schema(parts.schema).parquet(batch_folder(parts_dir, batch_id)).select("user_id").distinct()
        write_batch(_session_lists(known.join(changed, "user_id", "left_semi")), batch_folders(table_dir)[0], batch_id)

    run_available(parts, update, root, mode="update")
    lists = current_table(spark, table_dir, _session_lists(spark.createDataFrame([], parts.schema)).schema, ["user_id"])
    return lists.select("user_id", F.inline("sessions"))


def _session_lists(parts: DataFrame) -> DataFrame:
    """All sessions of each member as one array, which has fewer entries than the calendar has days."""
    session = F.struct(
        F.col("start").alias("session_start"), F.col("end").alias("session_end"), F.col("n").alias("num_tips"), F.col("items").alias("num_businesses")
    )
    return sessions(parts, "user_id", "business_id").groupBy("user_id").agg(F.collect_list(session).alias("sessions"))


def _ingest_job(
    spark: SparkSession, data_dir: str, job: str, tagged: DataFrame, key: list[str] | Column, table_schema
) -> DataFrame:
    """De-duplicate a tagged stream on ``key``, write valid and quarantined rows."""
    root = stream_root(spark, job, data_dir)
    batches, _ = batch_folders(root)
    if isinstance(key, Column):
        deduped = tagged.withColumn("_key", key).dropDuplicates(["_key"]).drop("_key")
    else:
        deduped = tagged.dropDuplicates(key)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batches, batch_id, partition_by=STATUS_COL)

    run_available(deduped, write, root)
    stored = read_batches(spark, batches, deduped.schema, STATUS_COL)
    return stored.filter(F.col(STATUS_COL) == VALID).select(*[f.name for f in table_schema.fields])


def air_quality_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid monitor reports once each, however late a repeat arrives.

    Repeats are whole rows (all 24 columns, NULL equal to NULL); invalid
    reports go to the quarantine partition with their reasons.
    """
    reports = read_stream(spark, data_dir, "air_quality").withColumn("measured_on", try_date("date"))
    tagged = tag_rows(reports, measurement_rules())
    cols = [f.name for f in TABLES["air_quality"].fields]
    return _ingest_job(spark, data_dir, "air_quality_stream_ingest", tagged, cols, MEASUREMENT_TABLE)


def review_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid reviews once per review id; invalid ones are quarantined.

    Valid rows are de-duplicated on the review id. Invalid rows are keyed by
    a hash of the whole row, so an invalid copy never blocks a later valid
    one and exact repeats of an invalid row are quarantined once.
    """
    reviews = read_stream(spark, data_dir, "reviews").withColumn("review_time", try_timestamp_ntz("date"))
    tagged = tag_rows(reviews, review_rules())
    row_hash = F.sha2(F.to_json(F.struct(*[F.col(c) for c in TABLES["reviews"].fieldNames()])), 256)
    key = F.when(
        F.col(STATUS_COL) == VALID, F.concat(F.lit("valid:"), F.col("review_id"))
    ).otherwise(F.concat(F.lit(f"{QUARANTINED}:"), row_hash))
    return _ingest_job(spark, data_dir, "review_stream_ingest", tagged, key, REVIEW_TABLE)


def stream_quarantine(spark: SparkSession, job: str, data_dir: str) -> DataFrame:
    """Rows an ingest stream (``job``) rejected so far, with their ``reason``.

    ``job`` is ``air_quality_stream_ingest`` or ``review_stream_ingest``;
    ``data_dir`` is the input the job was run on.
    """
    schemas = {"air_quality_stream_ingest": MEASUREMENT_TABLE, "review_stream_ingest": REVIEW_TABLE}
    table = schemas[job]
    batches, _ = batch_folders(stream_root(spark, job, data_dir))
    stored_schema = StructType(
        [*table.fields, StructField(REASON_COL, StringType(), True), StructField(STATUS_COL, StringType(), True)]
    )
    stored = read_batches(spark, batches, stored_schema, STATUS_COL)
    return stored.filter(F.col(STATUS_COL) == QUARANTINED).select(*table.fieldNames(), REASON_COL)
