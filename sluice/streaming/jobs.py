"""Structured Streaming jobs: landed-file ingestion, versioned upserts and ledger/log monitors.

All streams run with ``trigger(availableNow=True)`` and a checkpoint location, so a stopped job
restarts where it left off and never reads a file or an offset twice. No stream sets an
event-time watermark: late records are corrections and must never be dropped.

Upserts write through :func:`apply_to_buckets`: the target is hash-partitioned on the key into a
fixed number of buckets, and each micro-batch rewrites only the buckets it touches. The merged
buckets of micro-batch ``n`` are first written under ``staging/batch_id=n`` and then swapped into
the target with a dynamic partition overwrite, so replaying a micro-batch recomputes the same
buckets from the same inputs and changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.dedup import latest_per_key
from sluice.plans import erp, ledger
from sluice.plans.crm import conform, snapshot_order
from sluice.schemas import AGING_LINE_COLUMNS, AGING_LINE_NAMES, DEALS, ddl
from sluice.sources import fs

DEFAULT_BUCKETS = 16


def apply_to_buckets(rows: DataFrame, target: str, staging: str, batch_id: int, keys,
                     order: list[Column], buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge ``rows`` into the bucketed table at ``target`` keeping the first row per key under
    ``order``; only the buckets present in ``rows`` are read and rewritten."""
    spark = rows.sparkSession
    # The micro-batch is read once: bucket discovery and the merge both use the cached rows.
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).persist()
    try:
        # At most ``buckets`` values.
        touched = [r[0] for r in rows.select("_bucket").distinct().collect()]
        if not touched:
            return
        both = rows
        if fs.exists(spark, target):
            current = spark.read.schema(rows.schema).parquet(target).filter(F.col("_bucket").isin(touched))
            both = current.unionByName(rows)
        # Clustering by bucket lets one task merge and write each bucket (one file per bucket);
        # the version pick partitions by (bucket, key), which that clustering already satisfies.
        both = both.repartition(len(touched), "_bucket")
        merged = latest_per_key(both, ["_bucket", *keys], order)
        stage = os.path.join(staging, f"batch_id={batch_id}")
        merged.write.mode("overwrite").partitionBy("_bucket").parquet(stage)
    finally:
        rows.unpersist()
    (spark.read.schema(merged.schema).parquet(stage).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(target))


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", state_partitions: int | None = None) -> None:
    """Process everything available now in micro-batches, then stop (restartable from ``checkpoint``).

    ``state_partitions`` sets the number of state-store partitions of a stateful stream; Spark
    fixes it at the checkpoint's first run, so it should be sized to the state, not to a cluster
    that may change. The session's own setting is restored afterwards.
    """
    spark = stream.sparkSession
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    if state_partitions:
        spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        q = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)


def upsert_stream(stream: DataFrame, keys, order_fn: Callable[[], list[Column]], target: str, work: str,
                  buckets: int = DEFAULT_BUCKETS, output_mode: str = "append") -> None:
    """Apply every micro-batch of ``stream`` to ``target``: per key the first row under ``order_fn()``
    across the table and the micro-batch wins."""
    staging = os.path.join(work, "staging")

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_to_buckets(batch, target, staging, batch_id, keys, order_fn(), buckets)

    run_available(stream, handle, os.path.join(work, "checkpoint"), output_mode)


# ---------------------------------------------------------------------------------------------
# Deals

def stream_upsert_deals(spark: SparkSession, source_dir: str, schema: str, work: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Upsert deal pull files as they arrive; the result equals the deal snapshot job.

    The table keeps the winning raw pull row per (tenant, slice, id), envelope included, so a
    later micro-batch compares against the exact same ordering the batch job uses (update_time,
    then fetch time, page offset, position and pull status). Stale or null-versioned records
    never replace a newer one.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    target = os.path.join(work, "deals")
    upsert_stream(stream, ["tenant", "slice", "id"], lambda: snapshot_order(DEALS), target, work)
    return conform(spark.read.parquet(target).drop("_bucket"), DEALS)


# ---------------------------------------------------------------------------------------------
# Landed aging-line files

LANDED_CSV_SCHEMA = ddl(AGING_LINE_COLUMNS)
CSV_OPTIONS = {
    "header": "true", "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "enforceSchema": "false",
}


def landed_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1,
                       archive_dir: str | None = None) -> DataFrame:
    """Stream of landed chunk files (``file_name=<name>/part-*.csv`` under ``landing_dir``), read with
    the declared extract schema and checked against each file's header. ``landed_at`` is the file's
    modification time. Consumed files are moved to ``archive_dir`` when one is given."""
    reader = spark.readStream.schema(f"{LANDED_CSV_SCHEMA}, file_name string").options(**CSV_OPTIONS)
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    rows = reader.csv(landing_dir)
    return rows.withColumn("landed_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz"))


def landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Batch scan of a landing directory: every landed chunk file's rows under the declared
    extract schema (headers checked), with ``file_name`` and ``landed_at`` as in the stream."""
    rows = spark.read.schema(f"{LANDED_CSV_SCHEMA}, file_name string").options(**CSV_OPTIONS).csv(landing_dir)
    return rows.withColumn("landed_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz"))


def landing_stream(spark: SparkSession, landing_dir: str, work: str, archive_dir: str | None = None,
                   files_per_batch: int = 1) -> DataFrame:
    """Ingest every landed file exactly once into a typed table (sentinels removed, dates parsed).

    The file sink's own log plus the checkpoint make ingestion exactly-once across restarts.
    """
    out = os.path.join(work, "lines")
    typed = erp.staged_lines(landed_file_stream(spark, landing_dir, files_per_batch, archive_dir))
    q = (typed.select("file_name", *AGING_LINE_NAMES).writeStream.format("parquet")
         .option("checkpointLocation", os.path.join(work, "checkpoint")).trigger(availableNow=True).start(out))
    q.awaitTermination()
    return spark.read.parquet(out).select("file_name", *AGING_LINE_NAMES)


def stream_upsert_aging_lines(spark: SparkSession, landing_dir: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """Upsert landed aging lines per micro-batch: greatest last_update_date wins, ties to the later
    landing, then the greater file name; the result equals the INCR batch load."""
    typed = erp.staged_lines(landed_file_stream(spark, landing_dir, files_per_batch))
    typed = typed.select("file_name", "landed_at", *AGING_LINE_NAMES)
    target = os.path.join(work, "aging_lines")
    upsert_stream(typed, [erp.LINE_KEY], erp.load_order, target, work)
    return spark.read.parquet(target).select(*AGING_LINE_NAMES)


# ---------------------------------------------------------------------------------------------
# Ledger and log monitors

def stream_batch_status(spark: SparkSession, source_dir: str, schema: str, work: str, files_per_batch: int = 1,
                        state_partitions: int | None = None) -> DataFrame:
    """Maintain every batch's current state from the status-event stream.

    Repeated events are dropped by a streaming de-duplication, the state per batch is a streaming
    aggregation kept in the checkpointed state store, and each micro-batch's changed batches
    (update mode) replace their rows in the bucketed result table.
    """
    events = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    events = events.dropDuplicates(["batch_id", "batch_name", "batch_status", "event_time"])
    latest = F.max_by(
        F.struct("batch_status", "batch_load_type", "source_app_id", "src_extr_start_date", "src_extr_end_date",
                 "batch_end_date"),
        F.struct("event_time", F.when(F.col("batch_status").isin("COMPLETED", "FAILED"), 1).otherwise(0)),
    )
    state = events.groupBy("batch_id", "batch_name").agg(
        latest.alias("l"), F.min("batch_start_date").alias("started_at"),
        F.count_if(F.col("batch_status") == "RUNNING").alias("runs"),
    ).select(
        "batch_id", "batch_name", F.col("l.source_app_id").alias("source_app_id"),
        F.col("l.batch_load_type").alias("batch_load_type"), F.col("l.batch_status").alias("status"), "started_at",
        F.col("l.batch_end_date").alias("ended_at"), F.col("l.src_extr_start_date").alias("src_extr_start_date"),
        F.col("l.src_extr_end_date").alias("src_extr_end_date"), "runs",
    )
    target = os.path.join(work, "batch_status")
    staging = os.path.join(work, "staging")

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_to_buckets(batch.withColumn("_seen", F.lit(batch_id)), target, staging, batch_id,
                         ["batch_id", "batch_name"], [F.col("_seen").desc()])

    run_available(state, handle, os.path.join(work, "checkpoint"), "update", state_partitions)
    return spark.read.parquet(target).select(*ledger.BATCH_STATUS_COLUMNS)


def stream_error_context(spark: SparkSession, source_dir: str, schema: str, work: str, files_per_batch: int = 1,
                         state_partitions: int | None = None) -> DataFrame:
    """Error summaries per log file from log lines arriving in any order and any micro-batches.

    The lines of each file are collected in the checkpointed state store (a streaming
    aggregation); every micro-batch recomputes the summaries of just the files it touched and
    replaces their rows in the result table.
    """
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    per_file = lines.groupBy("log_path").agg(F.collect_list(F.struct("line_no", "line")).alias("lines"))
    target = os.path.join(work, "summaries")
    staging = os.path.join(work, "staging")

    def handle(batch: DataFrame, batch_id: int) -> None:
        flat = batch.select("log_path", F.explode("lines").alias("l")).select("log_path", "l.line_no", "l.line")
        summaries = ledger.log_summaries(flat).withColumn("_seen", F.lit(batch_id))
        apply_to_buckets(summaries, target, staging, batch_id, ["log_path"], [F.col("_seen").desc()])

    run_available(per_file, handle, os.path.join(work, "checkpoint"), "update", state_partitions)
    if not fs.exists(spark, target):
        return spark.createDataFrame([], "log_path string, windows bigint, summary string")
    return spark.read.parquet(target).select("log_path", "windows", "summary")
