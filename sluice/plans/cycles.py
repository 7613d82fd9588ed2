"""End-to-end ERP runs: FULL and INCR loads with ledger bookkeeping, and the daily cycle.

Every run writes data first and ledger events last: a batch is recorded COMPLETED only after its
target is written, and a failure appends FAILED events before re-raising. Ledger tables are
append-only Parquet folders under the run's warehouse root.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice import functions as fx
from sluice.plans import erp, ledger
from sluice.plans.config import typed_params
from sluice.schemas import AGING_LINE_NAMES, BATCH_EVENTS, ETL_PARAMS, JOB_EVENTS, TABLE_SCHEMAS, ddl
from sluice.session import new_location
from sluice.operators.merge import merge_bucketed, merge_upsert
from sluice.sources import fs, warehouse
from sluice.sources.tables import read_table

AS_OF = ledger.AS_OF


def _ts(text: str):
    return F.lit(text).cast("timestamp_ntz")


def append_events(events: DataFrame, ledger_root: str, table: str = "batch_events") -> None:
    """Append ledger events (never rewriting earlier ones)."""
    events.write.mode("append").parquet(os.path.join(ledger_root, table))


JOB_ERRORS = "job_id bigint, try_number int, batch_id bigint, job_name string, job_log_summary string"


def read_events(spark: SparkSession, ledger_root: str, table: str = "batch_events") -> DataFrame:
    """A table of the ledger; empty before anything was appended to it."""
    schema = {"batch_events": ddl(BATCH_EVENTS), "job_events": ddl(JOB_EVENTS), "job_errors": JOB_ERRORS,
              "versions": VERSION_COLUMNS, "applied_files": APPLIED_COLUMNS}[table]
    path = os.path.join(ledger_root, table)
    return spark.read.schema(schema).parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], schema)


def batch_events_for(batches: DataFrame, batch_name: str, status: str, load_type: str, as_of: str = AS_OF) -> DataFrame:
    """One status event per batch id in ``batches`` (a frame with a ``batch_id`` column)."""
    closing = status in ("COMPLETED", "FAILED")
    return batches.select("batch_id").distinct().select(
        F.col("batch_id").cast("bigint"), F.lit(batch_name).alias("batch_name"), F.lit(load_type).alias("batch_load_type"),
        F.lit(status).alias("batch_status"), _ts(as_of).alias("event_time"), _ts(as_of).alias("batch_start_date"),
        (_ts(as_of) if closing else F.lit(None).cast("timestamp_ntz")).alias("batch_end_date"),
        F.lit(None).cast("timestamp_ntz").alias("src_extr_start_date"),
        F.lit(None).cast("timestamp_ntz").alias("src_extr_end_date"),
        F.lit(None).cast("int").alias("prune_days"), F.lit(None).cast("bigint").alias("source_app_id"),
    )


TARGET_BUCKETS = 16
AGING_TARGET = "aging_lines"
VERSION_COLUMNS = "table_name string, location string, buckets int, batch_id bigint, written_at timestamp_ntz"
APPLIED_COLUMNS = "file_name string, landed_at timestamp_ntz, location string"


def now() -> str:
    """The time that ledger events carry, in UTC; a run's ``as_of`` only decides its window."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def record_version(spark: SparkSession, root: str, table: str, location: str, batch_id: int | None = None,
                   buckets: int | None = None) -> None:
    """Make ``location`` the current version of a table under ``root``. Earlier versions stay."""
    row = spark.createDataFrame([(table, location, buckets, batch_id)], "table_name string, location string, buckets int, batch_id bigint")
    row.withColumn("written_at", _ts(now())).coalesce(1).write.mode("append").parquet(os.path.join(root, "ledger", "versions"))


def current_version(spark: SparkSession, root: str, table: str):
    """The row of a table's current version, or None before its first one."""
    versions = read_events(spark, os.path.join(root, "ledger"), "versions").filter(F.col("table_name") == table)
    return versions.agg(F.max_by(F.struct("location", "buckets", "batch_id"), "written_at").alias("v")).first()["v"]


def write_bucketed(df: DataFrame, location: str, key: str, buckets: int = TARGET_BUCKETS) -> str:
    """Write a target as a table bucketed and sorted by ``key`` at ``location``; later merges read it
    bucket by bucket without shuffling it. Returns the catalog name."""
    name = warehouse.table_name(location)
    df.write.bucketBy(buckets, key).sortBy(key).option("path", location).mode("errorifexists").saveAsTable(name)
    return name


def merge_landed(spark: SparkSession, landed_rows: DataFrame, root: str, batch_id: int | None = None,
                 buckets: int = TARGET_BUCKETS) -> DataFrame:
    """Merge the landed files that no earlier load took into the aging-line table under ``root``.

    The merged table is a new version at a new location, and one appended row makes it and its files
    count; a load that dies before that row leaves the table and its list of files as they were.
    Sentinels never reach the table. Without new files it stays as it is. The table is bucketed by
    line id, so a load shuffles only the new rows; ``buckets`` (about one per GB) may change from
    load to load. Returns the current rows.
    """
    ledger_root = os.path.join(root, "ledger")
    current = current_version(spark, root, AGING_TARGET)
    target = os.path.join(root, AGING_TARGET, uuid.uuid4().hex[:12])
    committed = read_events(spark, ledger_root, "versions").select("location").distinct()
    applied = read_events(spark, ledger_root, "applied_files").join(committed, "location", "left_semi").select(
        F.col("file_name").alias("_file"), F.col("landed_at").alias("_landed"))
    same = F.col("file_name").eqNullSafe(F.col("_file")) & F.col("landed_at").eqNullSafe(F.col("_landed"))
    # The list is written before the rows are read, so a file that lands meanwhile waits for the next load.
    files = landed_rows.select("file_name", "landed_at").distinct().join(applied, same, "left_anti")
    append_events(files.withColumn("location", F.lit(target)), ledger_root, "applied_files")
    taken = read_events(spark, ledger_root, "applied_files").filter(F.col("location") == target).select(
        F.col("file_name").alias("_file"), F.col("landed_at").alias("_landed"))
    if current is None or not taken.isEmpty():
        merged = erp.merged_lines(erp.staged_lines(landed_rows.join(taken, same, "left_semi")))
        if current:
            known = warehouse.open_bucketed(spark, current["location"], erp.LINE_KEY, current["buckets"])
            merged = merge_bucketed(known.select(*AGING_LINE_NAMES), merged, erp.LINE_KEY, "last_update_date")
        write_bucketed(merged, target, erp.LINE_KEY, buckets)
        record_version(spark, root, AGING_TARGET, target, batch_id, buckets)
    return aging_lines(spark, root)


def aging_lines(spark: SparkSession, root: str) -> DataFrame:
    """The current aging-line table under ``root``."""
    return spark.read.parquet(current_version(spark, root, AGING_TARGET)["location"]).select(*AGING_LINE_NAMES)


def run_incremental_load(spark: SparkSession, landed_rows: DataFrame, root: str, buckets: int = TARGET_BUCKETS) -> DataFrame:
    """INCR load on its own: merge new landed files and record the load of every batch they name.

    A rerun of the same files changes nothing. Returns the aging-line table.
    """
    ledger_root = os.path.join(root, "ledger")
    batches = landed_rows.select(fx.batch_from_file("file_name").alias("batch_id")).distinct()
    append_events(batch_events_for(batches, "LOAD_INCR", "RUNNING", "INCR", now()), ledger_root)
    try:
        result = merge_landed(spark, landed_rows, root, buckets=buckets)
    except Exception:
        append_events(batch_events_for(batches, "LOAD_INCR", "FAILED", "INCR", now()), ledger_root)
        raise
    append_events(batch_events_for(batches, "LOAD_INCR", "COMPLETED", "INCR", now()), ledger_root)
    return result


def run_full_load(spark: SparkSession, landed_rows: DataFrame, batch, target: str, ledger_root: str,
                  as_of: str = AS_OF) -> str:
    """FULL load: truncate the target and reload it from one batch's files. The watermark is not
    moved by a FULL load."""
    one = spark.range(1).select(F.lit(batch).cast("bigint").alias("batch_id"))
    append_events(batch_events_for(one, "LOAD_INCR", "RUNNING", "FULL", as_of), ledger_root)
    try:
        erp.full_load_rows(landed_rows, batch).write.mode("overwrite").parquet(target)
    except Exception:
        append_events(batch_events_for(one, "LOAD_INCR", "FAILED", "FULL", as_of), ledger_root)
        raise
    append_events(batch_events_for(one, "LOAD_INCR", "COMPLETED", "FULL", as_of), ledger_root)
    return target


def next_event(events: DataFrame, batch_id: int, batch_name: str, status: str) -> DataFrame:
    """A batch's next event: its window, lookback, application and load type stay as they are."""
    closing = status in ("COMPLETED", "FAILED")
    batch = ledger.batch_state(events).filter((F.col("batch_id") == batch_id) & (F.col("batch_name") == batch_name))
    time = _ts(now())
    return batch.select(
        "batch_id", "batch_name", "batch_load_type", F.lit(status).alias("batch_status"), time.alias("event_time"),
        (F.col("started_at") if closing else time).alias("batch_start_date"),
        (time if closing else F.lit(None).cast("timestamp_ntz")).alias("batch_end_date"),
        "src_extr_start_date", "src_extr_end_date", "prune_days", "source_app_id")


def job_event(spark: SparkSession, job_id: int, batch_id: int, batch_name: str, job_name: str, status: str) -> DataFrame:
    """One job status event (try 1) for the ledger."""
    source, target = JOB_TABLES[job_name]
    return spark.range(1).select(
        F.lit(job_id).cast("bigint").alias("job_id"), F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(batch_name).alias("batch_name"), F.lit(job_name).alias("job_name"), F.lit(source).alias("job_source"),
        F.lit(target).alias("job_target"), F.lit(batch_name.split("_")[0]).alias("job_type"),
        F.lit(job_name).alias("task_id"), F.lit(1).alias("try_number"), F.lit(status).alias("job_status"),
        _ts(now()).alias("event_time"),
    )


#: Source and target of each job of the daily cycle.
JOB_TABLES = {
    "extract_code_combinations": ("ERP.CODE_COMBINATIONS", "landing/CODE_COMBINATIONS"),
    "load_aging_period_lines": ("landing/AGING_PERIOD_LINES", "ODS_INCR.AGING_PERIOD_LINES"),
    "load_code_combinations": ("landing/CODE_COMBINATIONS", "ODS_INCR.CODE_COMBINATIONS"),
}


class DailyCycle:
    """The daily INCR cycle of one warehouse: ``base_dir`` holds the source tables and the ledger's
    history, ``root`` everything the cycle writes."""

    load_job = "load_aging_period_lines"

    def __init__(self, spark: SparkSession, base_dir: str, root: str, landing_dir: str | None = None,
                 buckets: int = TARGET_BUCKETS):
        self.spark, self.base_dir, self.root, self.buckets = spark, base_dir, root, buckets
        self.ledger_root = os.path.join(root, "ledger")
        self.landing_dir = landing_dir

    def events(self, table: str = "batch_events") -> DataFrame:
        return read_table(self.spark, self.base_dir, table).unionByName(read_events(self.spark, self.ledger_root, table))

    def params(self) -> DataFrame:
        """The parameter table that the last load wrote, or the configured one before the first load."""
        version = current_version(self.spark, self.root, "etl_params")
        if version is None:
            return read_table(self.spark, self.base_dir, "etl_params")
        return self.spark.read.schema(ddl(ETL_PARAMS)).parquet(version["location"])

    def last_batch(self):
        """Id, window and progress of the newest batch this warehouse opened, or None."""
        own = ledger.batch_state(read_events(self.spark, self.ledger_root))
        batches = own.groupBy("batch_id").agg(
            F.max("src_extr_start_date").alias("start"), F.max("src_extr_end_date").alias("end"),
            F.max((F.col("batch_name") == "EXTRACT_INCR") & (F.col("status") == "COMPLETED")).alias("extracted"),
            F.max((F.col("batch_name") == "LOAD_INCR") & (F.col("status") == "COMPLETED")).alias("loaded"))
        return batches.agg(F.max_by(F.struct("batch_id", "start", "end", "extracted", "loaded"), "batch_id").alias("b")).first()["b"]

    def count_rows(self, as_of: str) -> None:
        """Write the row-count table that decides which tables are extracted in chunks."""
        stats = erp.source_stats(self.spark, self.base_dir, as_of)
        location = os.path.join(self.root, "row_counts", uuid.uuid4().hex[:12])
        stats.write.parquet(location)
        record_version(self.spark, self.root, "row_counts", location)

    def chunk_rows(self) -> int | None:
        """Chunk size of the account combinations, None if they are few enough for one chunk."""
        stats = self.spark.read.parquet(current_version(self.spark, self.root, "row_counts")["location"])
        plan = erp.bulk_chunk_plan(stats, read_table(self.spark, self.base_dir, "job_config"))
        return plan.filter(F.col("table_name") == erp.COMBOS).agg(F.min(F.col("hi") - F.col("lo"))).first()[0]

    def open_extract(self, as_of: str) -> None:
        """Open the next extract batch: its window starts at the last completed end less the lookback."""
        self.count_rows(as_of)
        opening = ledger.new_extract_events(typed_params(self.params()), self.events(), as_of, tracks=("INCR",))
        append_events(opening.withColumns({"event_time": _ts(now()), "batch_start_date": _ts(now())}), self.ledger_root)

    def run_job(self, batch_id: int, batch_name: str, job_name: str, work) -> None:
        """Run ``work()`` as a job of an open batch and close both, as COMPLETED or, with an error row, as FAILED."""
        # A single writer assigns job ids after the greatest one in the ledger.
        job_id = (self.events("job_events").agg(F.max("job_id")).first()[0] or 0) + 1

        def close(status: str) -> None:
            append_events(job_event(self.spark, job_id, batch_id, batch_name, job_name, status), self.ledger_root, "job_events")
            append_events(next_event(self.events(), batch_id, batch_name, status), self.ledger_root)

        append_events(job_event(self.spark, job_id, batch_id, batch_name, job_name, "RUNNING"), self.ledger_root, "job_events")
        try:
            work()
        except Exception as exc:
            close("FAILED")
            error = self.spark.createDataFrame([(job_id, 1, batch_id, job_name, str(exc))], JOB_ERRORS)
            append_events(error.withColumn("job_log_summary", fx.clean_message(F.col("job_log_summary"))), self.ledger_root, "job_errors")
            raise
        close("COMPLETED")

    def extract(self, batch) -> None:
        """Land the account combinations of the batch's window as headered CSV files with a sentinel each."""
        rows = erp.chunked_rows(
            read_table(self.spark, self.base_dir, "code_combos"), "code_combination_id", "last_update_date", str(batch["start"]),
            str(batch["end"]), self.chunk_rows() or 2**62, now()[:19], new_location(self.spark, "extract-stage"))
        location = os.path.join(self.root, "landing", f"{erp.COMBOS}_UCM{batch['batch_id']}", uuid.uuid4().hex[:12])
        land_extract(rows, location, erp.COMBOS, batch["batch_id"])
        record_version(self.spark, self.root, f"landing/{erp.COMBOS}", location, batch["batch_id"])

    def load(self, batch_id: int) -> None:
        if self.landing_dir:
            from sluice.streaming.jobs import landed_files

            landed = landed_files(self.spark, self.landing_dir)
        else:
            landed = erp.landed(self.spark, self.base_dir)
        merge_landed(self.spark, landed, self.root, batch_id, self.buckets)

    def advance_watermark(self, batch_id: int) -> None:
        """Write the parameter table with the extract start moved, once for each loaded batch."""
        version = current_version(self.spark, self.root, "etl_params")
        if version and version["batch_id"] >= batch_id:
            return
        params = self.params()
        location = os.path.join(self.root, "etl_params", uuid.uuid4().hex[:12])
        ledger.advanced_params(params, ledger.batch_state(self.events()), typed_params(params)).write.parquet(location)
        record_version(self.spark, self.root, "etl_params", location, batch_id)

    def finish(self, batch) -> None:
        """Run what the ledger doesn't show as completed of a batch."""
        batch_id = batch["batch_id"]
        if not batch["extracted"]:
            self.run_job(batch_id, "EXTRACT_INCR", "extract_code_combinations", lambda: self.extract(batch))
        if not batch["loaded"]:
            events = self.events()
            opening = ledger.new_load_events(events, now()).filter(F.col("batch_id") == batch_id)
            append_events(opening.unionByName(next_event(events, batch_id, "LOAD_INCR", "RUNNING")), self.ledger_root)
            self.run_job(batch_id, "LOAD_INCR", self.load_job, lambda: self.load(batch_id))
        # A failed step raises before this, so the watermark never moves after it.
        self.advance_watermark(batch_id)

    def log_errors(self) -> None:
        """Add the summaries of failed attempts that the error log doesn't hold yet."""
        lines = read_table(self.spark, self.base_dir, "log_lines").select("log_path", "line_no", "line")
        errors = ledger.error_rows(read_table(self.spark, self.base_dir, "job_events"), lines)
        known = read_events(self.spark, self.ledger_root, "job_errors").select("job_id", "try_number").distinct()
        append_events(errors.join(known, ["job_id", "try_number"], "left_anti"), self.ledger_root, "job_errors")

    def advance(self, as_of: str) -> None:
        """Finish the batch that an earlier run left open, then run the day's own."""
        last = self.last_batch()
        if last:
            self.finish(last)
        if last is None or last["end"] < datetime.fromisoformat(as_of) + timedelta(days=1):
            self.open_extract(as_of)
            self.finish(self.last_batch())

    def run(self, as_of: str = AS_OF) -> DataFrame:
        self.advance(as_of)
        self.log_errors()
        return aging_lines(self.spark, self.root)


ACCOUNTS = "code_combinations"
DAY_REPORT = ("as_of timestamp_ntz, batch_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, extracted_rows bigint, "
              "load_status string, watermark string")


class AccountCycle(DailyCycle):
    """The daily cycle of the account combinations: each load merges what its own batch's extract landed."""

    load_job = "load_code_combinations"

    def count_rows(self, as_of: str) -> None:
        """One table in one chunk needs no row counts."""

    def chunk_rows(self) -> int | None:
        return None

    def landed(self, batch_id: int) -> DataFrame:
        """The rows that a batch's extract landed, typed, without the sentinel."""
        landing = read_events(self.spark, self.ledger_root, "versions").filter(
            (F.col("table_name") == f"landing/{erp.COMBOS}") & (F.col("batch_id") == batch_id))
        return landed_extract(self.spark, landing.agg(F.max_by("location", "written_at")).first()[0], "code_combos", "code_combination_id")

    def load(self, batch_id: int) -> None:
        rows, current = self.landed(batch_id), current_version(self.spark, self.root, ACCOUNTS)
        if current:
            rows = merge_upsert(self.spark.read.parquet(current["location"]), rows, ["code_combination_id"], "last_update_date")
        location = os.path.join(self.root, ACCOUNTS, uuid.uuid4().hex[:12])
        rows.write.parquet(location)
        record_version(self.spark, self.root, ACCOUNTS, location, batch_id)

    def run(self, as_of: str = AS_OF) -> DataFrame:
        self.advance(as_of)
        return self.spark.read.parquet(current_version(self.spark, self.root, ACCOUNTS)["location"])

    def catch_up(self, days: list[str]) -> DataFrame:
        """Run several days in a row and report each as it ended: its batch, window, extracted rows, the
        state of its load, and the watermark. A day whose load fails doesn't stop the next one, which
        repeats that load before its own work. Any other failure is raised."""
        report = []
        for as_of in days:
            try:
                self.advance(as_of)
            except Exception:
                failed = self.last_batch()
                if failed is None or not failed["extracted"] or failed["loaded"]:
                    raise
            batch = self.last_batch()
            state = ledger.batch_state(read_events(self.spark, self.ledger_root)).filter(
                (F.col("batch_id") == batch["batch_id"]) & (F.col("batch_name") == "LOAD_INCR")).first()
            start = self.params().filter("track = 'INCR' and parameter_name = 'SRC_EXTRACT_START_DATE'").agg(F.max("value")).first()[0]
            report.append((datetime.fromisoformat(as_of), batch["batch_id"], batch["start"], batch["end"], self.landed(batch["batch_id"]).count(),
                           state["status"], start))
        return self.spark.createDataFrame(report, DAY_REPORT)


def landed_extract(spark: SparkSession, location: str, table: str, key: str) -> DataFrame:
    """Read an extract's chunk files back into the columns and types of ``table``, without sentinels."""
    fields = TABLE_SCHEMAS[table]
    columns = [(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(fields)]
    text = spark.read.schema(", ".join(f"`{name}` string" for name, _ in columns)).options(header=True, escape='"', multiLine=True).csv(location)
    typed = [(fx.parse_ts(name, fx.ERP_TS_FILE_FORMAT) if kind == "timestamp_ntz" else F.col(name).cast(kind)).alias(name) for name, kind in columns]
    return text.select(*typed).filter(~F.col(key).eqNullSafe(-1))


def land_extract(extract: DataFrame, location: str, table: str, batch_id: int) -> None:
    """Write an extract's chunks as headered CSV, one folder for each chunk file
    (``file_name=<TABLE>_UCM<batch>_<chunk>.csv``) with its data rows and its sentinel."""
    name = F.concat(F.lit(f"{table}_UCM{batch_id}_"), F.col("chunk_no").cast("string"), F.lit(".csv"))
    extract.withColumn("file_name", name).drop("chunk_no", "row_num").write.partitionBy("file_name").option(
        "header", True).option("escape", '"').csv(location)


def run_daily_cycle(spark: SparkSession, base_dir: str, root: str, as_of: str = AS_OF, landing_dir: str | None = None,
                    buckets: int = TARGET_BUCKETS) -> DataFrame:
    """The daily INCR cycle over the source tables in ``base_dir``, writing under ``root``.

    Steps: write the row-count table; open the extract batch; land the account combinations changed
    in its window, in chunks when they are many; open the batch's load; merge landed aging-line files
    that are new (from ``landing_dir``, or else the landed table in ``base_dir``); advance the
    watermark; log the errors of failed jobs. Call it with the same ``root`` each day. A run first
    finishes the batch that a failed one left open; for a day that is loaded it changes nothing.
    """
    return DailyCycle(spark, base_dir, root, landing_dir, buckets).run(as_of)


def daily_erp_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the daily ERP cycle into a fresh warehouse and return the loaded aging-line table."""
    return run_daily_cycle(spark, base_dir, new_location(spark, "erp"))
