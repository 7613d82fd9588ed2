"""Run ledger: batch and job state from append-only events, extract windows, the watermark,
error summaries from task logs, and new ledger events.

The ledger is append-only; the current state of a batch or job is an aggregate over its events
(``max_by`` on event time), never an in-place update. All lookups are set-based over every
pipeline at once. Windows that order a pipeline's batches are partitioned by the pipeline
(batch name and source application), so a window never holds more than one pipeline's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice import functions as fx
from sluice.plans.config import typed_params
from sluice.session import new_location
from sluice.sources.tables import read_table

AS_OF = "2024-07-01 00:00:00"
TRACKS = ("INCR", "HIST", "PE")
WATERMARK_OVERLAP_DAYS = 3
DATA_RETENTION_DAYS = 2
LOG_RETENTION_DAYS = 7


def _ts(text: str):
    return F.lit(text).cast("timestamp_ntz")


def _closing_rank(status):
    """Order of statuses at equal event time: a closing status wins over RUNNING."""
    return F.when(status.isin("COMPLETED", "FAILED"), F.lit(1)).otherwise(F.lit(0))


def batch_state(events: DataFrame) -> DataFrame:
    """Current state per (batch_id, batch_name) from batch status events.

    Status, load type, application, window and end come from the latest event (a closing event
    wins a tie); started_at is the earliest start; runs counts distinct RUNNING events, so a
    rerun counts twice while repeated identical events count once.
    """
    latest = F.max_by(
        F.struct("batch_status", "batch_load_type", "source_app_id", "src_extr_start_date",
                 "src_extr_end_date", "batch_end_date", "prune_days"),
        F.struct("event_time", _closing_rank(F.col("batch_status"))),
    )
    agg = events.groupBy("batch_id", "batch_name").agg(
        latest.alias("l"),
        F.min("batch_start_date").alias("started_at"),
        F.count_distinct(F.when(F.col("batch_status") == "RUNNING", F.col("event_time"))).alias("runs"),
    )
    return agg.select(
        "batch_id", "batch_name", F.col("l.source_app_id").alias("source_app_id"),
        F.col("l.batch_load_type").alias("batch_load_type"), F.col("l.batch_status").alias("status"),
        "started_at", F.col("l.batch_end_date").alias("ended_at"),
        F.col("l.src_extr_start_date").alias("src_extr_start_date"),
        F.col("l.src_extr_end_date").alias("src_extr_end_date"), "runs",
        F.col("l.prune_days").alias("prune_days"),
    )


BATCH_STATUS_COLUMNS = [
    "batch_id", "batch_name", "source_app_id", "batch_load_type", "status", "started_at", "ended_at",
    "src_extr_start_date", "src_extr_end_date", "runs",
]


def batch_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every batch."""
    return batch_state(read_table(spark, base_dir, "batch_events")).select(*BATCH_STATUS_COLUMNS)


def latest_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (application, batch name): newest completed batch by end and newest open batch by start."""
    st = batch_state(read_table(spark, base_dir, "batch_events"))
    done = F.col("status") == "COMPLETED"
    is_open = F.col("status").isin("RUNNING", "FAILED")
    agg = st.groupBy("source_app_id", "batch_name").agg(
        F.max_by(F.struct("batch_id", "ended_at"), F.when(done, F.struct("ended_at", "batch_id"))).alias("c"),
        F.max_by(F.struct("batch_id", "status"), F.when(is_open, F.struct("started_at", "batch_id"))).alias("o"),
    )
    return agg.select(
        "source_app_id", "batch_name", F.col("c.batch_id").alias("completed_batch_id"),
        F.col("c.ended_at").alias("completed_end"), F.col("o.batch_id").alias("open_batch_id"),
        F.col("o.status").alias("open_status"),
    )


def job_state(job_events: DataFrame, batches: DataFrame) -> DataFrame:
    """Audit row per job: final status, first start, last end, tries and its batch's status."""
    closing = F.col("job_status").isin("COMPLETED", "FAILED")
    latest = F.max_by(
        F.struct("job_status", "batch_id", "batch_name", "job_name", "job_source", "job_target", "job_type"),
        F.struct("event_time", _closing_rank(F.col("job_status"))),
    )
    jobs = job_events.groupBy("job_id").agg(
        latest.alias("l"),
        F.min("event_time").alias("started_at"),
        F.max(F.when(closing, F.col("event_time"))).alias("ended_at"),
        F.max("try_number").alias("tries"),
    )
    jobs = jobs.select(
        "job_id", "l.batch_id", "l.batch_name", "l.job_name", "l.job_source", "l.job_target", "l.job_type",
        F.col("l.job_status").alias("status"), "started_at", "ended_at", "tries",
    )
    b = batches.select("batch_id", "batch_name", F.col("status").alias("batch_status"))
    return jobs.join(b, ["batch_id", "batch_name"], "left").select(
        "job_id", "batch_id", "batch_name", "job_name", "job_source", "job_target", "job_type", "status",
        "started_at", "ended_at", "tries", "batch_status",
    )


def job_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit row per job, tied to its batch."""
    batches = batch_state(read_table(spark, base_dir, "batch_events"))
    return job_state(read_table(spark, base_dir, "job_events"), batches)


def windows(params: DataFrame, batches: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Next extract window per track: FULL starts at the configured date; otherwise at the latest
    completed extract end of the track's application minus its lookback (keeping the time of
    day), falling back to the configured date. The window ends one day after ``as_of``."""
    done = batches.filter(F.col("status") == "COMPLETED").groupBy("batch_name", "source_app_id").agg(
        F.max("src_extr_end_date").alias("last_end")
    )
    p = params.withColumn("batch_name", F.concat(F.lit("EXTRACT_"), F.col("track")))
    joined = p.join(done, ["batch_name", "source_app_id"], "left")
    incremental = F.when(F.col("prune_days").isNotNull(), fx.minus_days("last_end", F.col("prune_days")))
    start = F.when(F.col("load_type") == "FULL", F.col("src_extract_start")).otherwise(
        F.coalesce(incremental, F.col("src_extract_start"))
    )
    return joined.select(
        "track", "load_type", start.alias("window_start"), fx.plus_days(_ts(as_of), 1).alias("window_end"),
        "batch_name", "prune_days", "source_app_id",
    )


def extract_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next extract window of each track."""
    params = typed_params(read_table(spark, base_dir, "etl_params"))
    batches = batch_state(read_table(spark, base_dir, "batch_events"))
    return windows(params, batches).select("track", "load_type", "window_start", "window_end")


def advanced_params(params: DataFrame, batches: DataFrame, typed: DataFrame, track: str = "INCR",
                    days: int = WATERMARK_OVERLAP_DAYS, load_ok: bool = True) -> DataFrame:
    """The parameter table after a load: the track's SRC_EXTRACT_START_DATE becomes the latest
    completed extract end (of the track's application) minus ``days``, as ``yyyy-MM-dd HH:mm:ss``.

    A failed load (``load_ok`` false) or no completed extract leaves the table unchanged.
    """
    if not load_ok:
        return params
    app = typed.filter(F.col("track") == track).select("source_app_id")
    done = batches.filter((F.col("status") == "COMPLETED") & (F.col("batch_name") == f"EXTRACT_{track}"))
    done = done.join(app, "source_app_id", "left_semi")
    new_value = done.agg(F.date_format(fx.minus_days(F.max("src_extr_end_date"), days), fx.ISO_TS_FORMAT)).scalar()
    hit = (F.col("track") == track) & (F.col("parameter_name") == "SRC_EXTRACT_START_DATE")
    return params.withColumn("value", F.when(hit, F.coalesce(new_value, F.col("value"))).otherwise(F.col("value")))


def advance_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move the INCR extract start after a good load and write the parameter table as a new version."""
    raw = read_table(spark, base_dir, "etl_params")
    batches = batch_state(read_table(spark, base_dir, "batch_events"))
    out = advanced_params(raw, batches, typed_params(raw))
    location = new_location(spark, "etl_params")
    out.write.parquet(location)
    return spark.read.schema(out.schema).parquet(location)


EVENT_COLUMNS = [
    "batch_id", "batch_name", "batch_load_type", "batch_status", "event_time", "batch_start_date",
    "batch_end_date", "src_extr_start_date", "src_extr_end_date", "prune_days", "source_app_id",
]


def new_extract_events(params: DataFrame, events: DataFrame, as_of: str = AS_OF, tracks=TRACKS) -> DataFrame:
    """RUNNING events opening the next extract batch of each track, with fresh ids assigned after
    the greatest id in the ledger in track order (a single writer assigns ids)."""
    batches = batch_state(events)
    win = windows(params, batches, as_of).filter(F.col("track").isin(*tracks))
    position = F.array_position(F.array(*[F.lit(t) for t in tracks]), F.col("track"))
    top = events.agg(F.max("batch_id")).scalar()
    return win.select(
        (F.coalesce(top, F.lit(0)) + position).cast("bigint").alias("batch_id"), "batch_name",
        F.col("load_type").alias("batch_load_type"), F.lit("RUNNING").alias("batch_status"),
        _ts(as_of).alias("event_time"), _ts(as_of).alias("batch_start_date"),
        F.lit(None).cast("timestamp_ntz").alias("batch_end_date"),
        F.col("window_start").alias("src_extr_start_date"), F.col("window_end").alias("src_extr_end_date"),
        "prune_days", "source_app_id",
    )


def _appended(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Append new events to a ledger table (a fresh one here) and return what was appended."""
    location = new_location(spark, "batch_events")
    events.write.mode("append").parquet(location)
    return spark.read.schema(events.schema).parquet(location)


def open_extract_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next RUNNING extract batch of every track, appended as new ledger events."""
    params = typed_params(read_table(spark, base_dir, "etl_params"))
    return _appended(spark, new_extract_events(params, read_table(spark, base_dir, "batch_events")))


def new_load_events(events: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """RUNNING load events for every completed extract without a load, inheriting id and window."""
    st = batch_state(events).filter(
        (F.col("status") == "COMPLETED") & F.col("batch_name").startswith("EXTRACT_")
    )
    st = st.withColumn("load_name", F.concat(F.lit("LOAD_"), F.expr("substring(batch_name, 9)")))
    loads = events.select("batch_id", F.col("batch_name").alias("load_name")).distinct()
    todo = st.join(loads, ["batch_id", "load_name"], "left_anti")
    return todo.select(
        "batch_id", F.col("load_name").alias("batch_name"), "batch_load_type", F.lit("RUNNING").alias("batch_status"),
        _ts(as_of).alias("event_time"), _ts(as_of).alias("batch_start_date"),
        F.lit(None).cast("timestamp_ntz").alias("batch_end_date"), "src_extr_start_date", "src_extr_end_date",
        "prune_days", "source_app_id",
    )


def open_load_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load batches opened for completed extracts that have none, appended as new ledger events."""
    return _appended(spark, new_load_events(read_table(spark, base_dir, "batch_events")))


def watermark_path(events: DataFrame, params: DataFrame, track: str = "INCR",
                   days: int = WATERMARK_OVERLAP_DAYS) -> DataFrame:
    """The configured start after each extract batch of the track's application, in batch order."""
    p = params.filter(F.col("track") == track).select("source_app_id", F.col("src_extract_start").alias("start"))
    st = batch_state(events).filter(F.col("batch_name") == f"EXTRACT_{track}").join(p, "source_app_id")
    w = Window.partitionBy("source_app_id", "batch_name").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    best = F.max(F.when(F.col("status") == "COMPLETED", F.col("src_extr_end_date"))).over(w)
    return st.select("batch_id", "status", F.coalesce(fx.minus_days(best, days), F.col("start")).alias("watermark"))


def watermark_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    """INCR watermark after each extract batch."""
    params = typed_params(read_table(spark, base_dir, "etl_params"))
    return watermark_path(read_table(spark, base_dir, "batch_events"), params)


def window_gaps(batches: DataFrame, batch_name: str = "EXTRACT_INCR") -> DataFrame:
    """Consecutive completed extracts of each pipeline whose windows leave a gap: a row changed
    between the previous window's end and this window's start was extracted by neither."""
    done = batches.filter((F.col("batch_name") == batch_name) & (F.col("status") == "COMPLETED"))
    w = Window.partitionBy("source_app_id", "batch_name").orderBy("batch_id")
    prev = done.select(
        "source_app_id", "batch_id", F.lag("batch_id").over(w).alias("previous_batch_id"),
        F.lag("src_extr_end_date").over(w).alias("previous_end"), F.col("src_extr_start_date").alias("window_start"),
    )
    gap = F.timestamp_diff("SECOND", F.col("previous_end"), F.col("window_start"))
    return prev.filter(F.col("window_start") > F.col("previous_end")).select(
        "source_app_id", "batch_id", "previous_batch_id", "previous_end", "window_start", gap.alias("gap_seconds"))


def extract_window_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps between consecutive completed INCR extract windows."""
    return window_gaps(batch_state(read_table(spark, base_dir, "batch_events")))


def rerun_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """FAILED or RUNNING batches with their job progress and the last batch completed before them.

    The "completed before" lookup is an as-of match inside each pipeline: open batches and
    completed batches are merged in time order and a running maximum carries the greatest
    completed id forward, so no pairs are formed.
    """
    st = batch_state(read_table(spark, base_dir, "batch_events"))
    jobs = job_state(read_table(spark, base_dir, "job_events"), st)
    progress = jobs.groupBy("batch_id", "batch_name").agg(
        F.count_if(F.col("status") == "COMPLETED").alias("done_jobs"),
        F.count_if(F.col("status").isNull() | (F.col("status") != "COMPLETED")).alias("open_jobs"),
    )
    open_b = st.filter(F.col("status").isin("FAILED", "RUNNING"))
    marks = open_b.select("batch_name", "source_app_id", F.col("started_at").alias("t"), F.lit(0).alias("kind"),
                          "batch_id", F.lit(None).cast("bigint").alias("done_id"))
    done = st.filter((F.col("status") == "COMPLETED") & F.col("ended_at").isNotNull()).select(
        "batch_name", "source_app_id", F.col("ended_at").alias("t"), F.lit(1).alias("kind"),
        F.lit(None).cast("bigint").alias("batch_id"), F.col("batch_id").alias("done_id"))
    w = Window.partitionBy("batch_name", "source_app_id").orderBy("t", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    last = marks.unionByName(done).withColumn("last_completed_batch_id", F.max("done_id").over(w)).filter(
        F.col("kind") == 0).select("batch_id", "batch_name", "last_completed_batch_id")
    out = open_b.join(last, ["batch_id", "batch_name"], "left").join(progress, ["batch_id", "batch_name"], "left")
    return out.select(
        "batch_id", "batch_name", "status", F.coalesce("done_jobs", F.lit(0)).alias("done_jobs"),
        F.coalesce("open_jobs", F.lit(0)).alias("open_jobs"), "last_completed_batch_id",
    )


def ledger_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The global extremes schedulers read, as one row of scalar subqueries."""
    be = read_table(spark, base_dir, "batch_events")
    je = read_table(spark, base_dir, "job_events")
    jc = read_table(spark, base_dir, "job_config")
    return spark.range(1).select(
        be.agg(F.max("batch_id")).scalar().alias("max_batch_id"),
        je.agg(F.max("job_id")).scalar().alias("max_job_id"),
        be.agg(F.max(F.when(F.col("batch_status") == "COMPLETED", F.col("src_extr_end_date")))).scalar()
        .alias("max_completed_end"),
        jc.agg(F.max("depth")).scalar().alias("max_depth"),
        jc.agg(F.min(F.when(F.col("tbl_max_records") > 0, F.col("tbl_max_records")))).scalar().alias("min_chunk_rows"),
    )


def log_summaries(lines: DataFrame) -> DataFrame:
    """One summary per log file: each line containing ``ERROR`` with the next two lines, cleaned,
    as ``[[l, l, l], [l, ...]]``; overlapping windows repeat lines."""
    w = Window.partitionBy("log_path").orderBy("line_no")
    clean = fx.clean_message
    nxt1 = F.lead("line", 1).over(w)
    nxt2 = F.lead("line", 2).over(w)
    text = F.concat(F.lit("["), F.array_join(F.array_compact(F.array(clean(F.col("line")), clean(nxt1), clean(nxt2))), ", "), F.lit("]"))
    wins = lines.select("log_path", "line_no", "line", text.alias("w")).filter(F.col("line").contains("ERROR"))
    agg = wins.groupBy("log_path").agg(F.sort_array(F.collect_list(F.struct("line_no", "w"))).alias("ws"))
    return agg.select(
        "log_path", F.size("ws").cast("bigint").alias("windows"),
        F.concat(F.lit("["), F.array_join(F.transform("ws", lambda s: s["w"]), ", "), F.lit("]")).alias("summary"),
    )


def error_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error summary per task log file."""
    return log_summaries(read_table(spark, base_dir, "log_lines").select("log_path", "line_no", "line"))


def _log_keys(paths: DataFrame) -> DataFrame:
    """Batch id, task id and attempt parsed from a task log path."""
    p = F.col("log_path")
    return paths.select(
        "*",
        F.regexp_extract(p, r"run_id=scheduled__([0-9]+)/", 1).try_cast("bigint").alias("log_batch_id"),
        F.regexp_extract(p, r"/task_id=([^/]+)/", 1).alias("log_task_id"),
        F.regexp_extract(p, r"/attempt=([0-9]+)\.log$", 1).try_cast("int").alias("log_attempt"),
    )


def failed_attempts(job_events: DataFrame) -> DataFrame:
    failed = job_events.filter(F.col("job_status") == "FAILED")
    return failed.groupBy("job_id", "try_number").agg(
        F.max_by(F.struct("batch_id", "task_id"), "event_time").alias("f"), F.max("event_time").alias("failed_at")
    ).select("job_id", "try_number", "f.batch_id", F.col("f.task_id").alias("job_name"), "failed_at")


def error_rows(job_events: DataFrame, lines: DataFrame) -> DataFrame:
    """One error-log row per failed attempt with the cleaned summary of that attempt's log."""
    summaries = _log_keys(log_summaries(lines))
    att = failed_attempts(job_events)
    cond = (
        (att["batch_id"] == summaries["log_batch_id"]) & (att["job_name"] == summaries["log_task_id"])
        & (att["try_number"] == summaries["log_attempt"])
    )
    return att.join(summaries, cond, "left").select(
        "job_id", "try_number", "batch_id", "job_name", F.col("summary").alias("job_log_summary")
    )


def error_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error-log rows for every failed job attempt, appended to a fresh error-log table."""
    lines = read_table(spark, base_dir, "log_lines").select("log_path", "line_no", "line")
    rows = error_rows(read_table(spark, base_dir, "job_events"), lines)
    location = new_location(spark, "job_errors")
    rows.write.mode("append").parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def latest_failure(spark: SparkSession, base_dir: str) -> DataFrame:
    """The failed job with the greatest id and the newest log file of its task."""
    je = read_table(spark, base_dir, "job_events").filter(F.col("job_status") == "FAILED")
    top = je.groupBy().agg(F.max_by(F.struct("job_id", "batch_id", "task_id"), F.struct("job_id", "event_time")).alias("j"))
    top = top.filter(F.col("j").isNotNull()).select("j.job_id", "j.batch_id", "j.task_id")
    files = _log_keys(read_table(spark, base_dir, "log_lines").groupBy("log_path").agg(F.max("modified_at").alias("m")))
    cond = (top["batch_id"] == files["log_batch_id"]) & (top["task_id"] == files["log_task_id"])
    joined = top.join(files, cond, "left")
    return joined.groupBy("job_id", "batch_id", "task_id").agg(
        F.max_by("log_path", F.struct("m", "log_path")).alias("log_path")
    )


def job_duration_anomalies(spark: SparkSession, base_dir: str, min_attempts: int = 5, z_limit: float = 3.0) -> DataFrame:
    """Completed attempts whose run time is unusual for their job (|z| > 3 against the job's
    mean and population standard deviation, learned from all its completed attempts)."""
    je = read_table(spark, base_dir, "job_events")
    att = je.groupBy("job_id", "try_number").agg(
        F.min(F.when(F.col("job_status") == "RUNNING", F.col("event_time"))).alias("start"),
        F.max(F.when(F.col("job_status") == "COMPLETED", F.col("event_time"))).alias("done"),
        F.max_by("job_name", "event_time").alias("job_name"),
    ).filter(F.col("done").isNotNull())
    att = att.withColumn("duration_s", F.timestamp_diff("MICROSECOND", F.col("start"), F.col("done")) / F.lit(1e6))
    model = att.groupBy("job_name").agg(
        F.avg("duration_s").alias("mu"), F.stddev_pop("duration_s").alias("sd"), F.count("duration_s").alias("k")
    )
    scored = att.join(model, "job_name")
    z = F.when((F.col("sd") > 0) & (F.col("k") >= min_attempts), (F.col("duration_s") - F.col("mu")) / F.col("sd"))
    return scored.select(
        "job_id", "try_number", "job_name", "duration_s", z.alias("z"),
        F.coalesce(F.abs(z) > F.lit(z_limit), F.lit(False)).alias("is_anomaly"),
    )


def expired(files: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Files past retention: data files (not ``.txt``) older than 2 days, logs older than 7 days."""
    t = F.col("modified_at")
    data_old = (F.col("kind") == "data") & (t < fx.minus_days(_ts(as_of), DATA_RETENTION_DAYS)) & ~F.col("path").endswith(".txt")
    log_old = (F.col("kind") == "log") & (t < fx.minus_days(_ts(as_of), LOG_RETENTION_DAYS))
    return files.filter(data_old | log_old).select("path", "kind", "modified_at")


def expired_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed data files and log files past their retention (nothing is deleted)."""
    data = read_table(spark, base_dir, "aging_lines_landed").groupBy("file_name").agg(F.max("landed_at").alias("modified_at"))
    logs = read_table(spark, base_dir, "log_lines").groupBy("log_path").agg(F.max("modified_at").alias("modified_at"))
    files = data.select(F.col("file_name").alias("path"), F.lit("data").alias("kind"), "modified_at").unionByName(
        logs.select(F.col("log_path").alias("path"), F.lit("log").alias("kind"), "modified_at"))
    return expired(files)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

def _param_sql() -> str:
    ints = []
    for out, name, dtype in [("prune_days", "PRUNE_DAYS", "INTEGER"), ("no_of_rows", "NO_OF_ROWS", "BIGINT"),
                             ("no_of_files", "NO_OF_FILES", "INTEGER"), ("source_app_id", "SOURCE_APP_ID", "BIGINT"),
                             ("chunk_rows", "CHUNK_ROWS", "BIGINT")]:
        ints.append(
            f"CAST(CASE WHEN count(DISTINCT i) FILTER (WHERE n = '{name}') = 1 AND count(*) FILTER "
            f"(WHERE n = '{name}' AND i IS NULL) = 0 THEN max(i) FILTER (WHERE n = '{name}') END AS {dtype}) AS {out}"
        )
    return (
        "SELECT track, CASE WHEN count(*) FILTER (WHERE n = 'LOAD_TYPE') = 0 THEN 'INCR' "
        "WHEN count(DISTINCT mode) = 1 THEN max(mode) END AS load_type, "
        "CASE WHEN count(DISTINCT ts) FILTER (WHERE n = 'SRC_EXTRACT_START_DATE') = 1 AND count(*) FILTER "
        "(WHERE n = 'SRC_EXTRACT_START_DATE' AND ts IS NULL) = 0 THEN max(ts) END AS src_extract_start, "
        + ", ".join(ints)
        + " FROM (SELECT track, n, CASE WHEN n = 'LOAD_TYPE' THEN (CASE WHEN v = 'FULL' THEN 'FULL' ELSE 'INCR' END) END AS mode, "
        "CASE WHEN n = 'SRC_EXTRACT_START_DATE' THEN coalesce(try_strptime(v, '%Y-%m-%d %H:%M:%S'), "
        "try_strptime(v, '%Y-%m-%d')) END AS ts, "
        "CASE WHEN regexp_matches(v, '^[+-]?[0-9]+$') THEN TRY_CAST(v AS BIGINT) END AS i "
        "FROM (SELECT track, parameter_name AS n, trim(value) AS v FROM etl_params)) GROUP BY track"
    )


PARAM_LOOKUP_SQL = _param_sql()

_CLOSING = "CASE WHEN {s} IN ('COMPLETED', 'FAILED') THEN 1 ELSE 0 END"

_BATCH_STATE_SQL = (
    "SELECT l.batch_id, l.batch_name, l.source_app_id, l.batch_load_type, l.batch_status AS status, a.started_at, "
    "l.batch_end_date AS ended_at, l.src_extr_start_date, l.src_extr_end_date, a.runs, l.prune_days FROM "
    "(SELECT *, row_number() OVER (PARTITION BY batch_id, batch_name ORDER BY event_time DESC, "
    + _CLOSING.format(s="batch_status")
    + " DESC) AS rn FROM batch_events) l JOIN (SELECT batch_id, batch_name, min(batch_start_date) AS started_at, "
    "count(DISTINCT event_time) FILTER (WHERE batch_status = 'RUNNING') AS runs FROM batch_events GROUP BY ALL) a "
    "ON a.batch_id = l.batch_id AND a.batch_name = l.batch_name WHERE l.rn = 1"
)

BATCH_STATUS_SQL = f"SELECT {', '.join(BATCH_STATUS_COLUMNS)} FROM ({_BATCH_STATE_SQL})"

LATEST_BATCHES_SQL = (
    f"WITH bs AS ({_BATCH_STATE_SQL}), k AS (SELECT DISTINCT source_app_id, batch_name FROM bs), "
    "c AS (SELECT *, row_number() OVER (PARTITION BY source_app_id, batch_name ORDER BY ended_at DESC NULLS LAST, "
    "batch_id DESC) AS r FROM bs WHERE status = 'COMPLETED'), "
    "o AS (SELECT *, row_number() OVER (PARTITION BY source_app_id, batch_name ORDER BY started_at DESC NULLS LAST, "
    "batch_id DESC) AS r FROM bs WHERE status IN ('RUNNING', 'FAILED')) "
    "SELECT k.source_app_id, k.batch_name, c.batch_id AS completed_batch_id, c.ended_at AS completed_end, "
    "o.batch_id AS open_batch_id, o.status AS open_status FROM k "
    "LEFT JOIN c ON c.r = 1 AND c.source_app_id IS NOT DISTINCT FROM k.source_app_id AND c.batch_name = k.batch_name "
    "LEFT JOIN o ON o.r = 1 AND o.source_app_id IS NOT DISTINCT FROM k.source_app_id AND o.batch_name = k.batch_name"
)

JOB_AUDIT_SQL = (
    "SELECT l.job_id, l.batch_id, l.batch_name, l.job_name, l.job_source, l.job_target, l.job_type, "
    "l.job_status AS status, a.started_at, a.ended_at, a.tries, bs.status AS batch_status FROM "
    "(SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY event_time DESC, "
    + _CLOSING.format(s="job_status")
    + " DESC) AS rn FROM job_events) l JOIN (SELECT job_id, min(event_time) AS started_at, max(event_time) FILTER "
    "(WHERE job_status IN ('COMPLETED', 'FAILED')) AS ended_at, max(try_number) AS tries FROM job_events GROUP BY job_id) a "
    f"ON a.job_id = l.job_id LEFT JOIN ({_BATCH_STATE_SQL}) bs ON bs.batch_id = l.batch_id AND bs.batch_name = l.batch_name "
    "WHERE l.rn = 1"
)

_AS_OF_SQL = f"TIMESTAMP '{AS_OF}'"

_WINDOW_SQL = (
    f"SELECT pl.*, CASE WHEN load_type = 'FULL' THEN src_extract_start ELSE coalesce(CASE WHEN prune_days IS NOT NULL "
    f"THEN last_end - to_days(prune_days) END, src_extract_start) END AS window_start, "
    f"{_AS_OF_SQL} + INTERVAL 1 DAY AS window_end FROM ({PARAM_LOOKUP_SQL}) pl LEFT JOIN (SELECT batch_name, "
    f"source_app_id, max(src_extr_end_date) AS last_end FROM ({_BATCH_STATE_SQL}) WHERE status = 'COMPLETED' GROUP BY ALL) d "
    "ON d.batch_name = 'EXTRACT_' || pl.track AND d.source_app_id = pl.source_app_id"
)

EXTRACT_WINDOW_SQL = f"SELECT track, load_type, window_start, window_end FROM ({_WINDOW_SQL})"

ADVANCE_WATERMARK_SQL = (
    f"WITH nv AS (SELECT strftime(max(src_extr_end_date) - INTERVAL 3 DAY, '%Y-%m-%d %H:%M:%S') AS v FROM "
    f"({_BATCH_STATE_SQL}) WHERE status = 'COMPLETED' AND batch_name = 'EXTRACT_INCR' AND source_app_id IN "
    f"(SELECT source_app_id FROM ({PARAM_LOOKUP_SQL}) WHERE track = 'INCR')) "
    "SELECT track, parameter_name, CASE WHEN track = 'INCR' AND parameter_name = 'SRC_EXTRACT_START_DATE' "
    "THEN coalesce((SELECT v FROM nv), value) ELSE value END AS value FROM etl_params"
)

OPEN_EXTRACT_BATCHES_SQL = (
    "SELECT CAST((SELECT max(batch_id) FROM batch_events) + CASE track WHEN 'INCR' THEN 1 WHEN 'HIST' THEN 2 "
    "WHEN 'PE' THEN 3 END AS BIGINT) AS batch_id, 'EXTRACT_' || track AS batch_name, load_type AS batch_load_type, "
    f"'RUNNING' AS batch_status, {_AS_OF_SQL} AS event_time, {_AS_OF_SQL} AS batch_start_date, "
    "CAST(NULL AS TIMESTAMP) AS batch_end_date, window_start AS src_extr_start_date, window_end AS src_extr_end_date, "
    f"prune_days, source_app_id FROM ({_WINDOW_SQL}) WHERE track IN ('INCR', 'HIST', 'PE')"
)

OPEN_LOAD_BATCHES_SQL = (
    "SELECT batch_id, 'LOAD_' || substr(batch_name, 9) AS batch_name, batch_load_type, 'RUNNING' AS batch_status, "
    f"{_AS_OF_SQL} AS event_time, {_AS_OF_SQL} AS batch_start_date, CAST(NULL AS TIMESTAMP) AS batch_end_date, "
    f"src_extr_start_date, src_extr_end_date, prune_days, source_app_id FROM ({_BATCH_STATE_SQL}) bs "
    "WHERE status = 'COMPLETED' AND starts_with(batch_name, 'EXTRACT_') AND NOT EXISTS (SELECT 1 FROM batch_events e "
    "WHERE e.batch_id = bs.batch_id AND e.batch_name = 'LOAD_' || substr(bs.batch_name, 9))"
)

WATERMARK_TRAJECTORY_SQL = (
    "SELECT batch_id, status, coalesce(max(CASE WHEN status = 'COMPLETED' THEN src_extr_end_date END) OVER "
    "(ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - INTERVAL 3 DAY, "
    f"(SELECT src_extract_start FROM ({PARAM_LOOKUP_SQL}) WHERE track = 'INCR')) AS watermark FROM ({_BATCH_STATE_SQL}) "
    f"WHERE batch_name = 'EXTRACT_INCR' AND source_app_id = (SELECT source_app_id FROM ({PARAM_LOOKUP_SQL}) WHERE track = 'INCR')"
)

RERUN_CANDIDATES_SQL = (
    f"WITH bs AS ({_BATCH_STATE_SQL}), ja AS ({JOB_AUDIT_SQL}) SELECT b.batch_id, b.batch_name, b.status, "
    "(SELECT count(*) FROM ja WHERE ja.batch_id = b.batch_id AND ja.batch_name = b.batch_name AND ja.status = 'COMPLETED') "
    "AS done_jobs, (SELECT count(*) FROM ja WHERE ja.batch_id = b.batch_id AND ja.batch_name = b.batch_name AND "
    "ja.status IS DISTINCT FROM 'COMPLETED') AS open_jobs, (SELECT max(c.batch_id) FROM bs c WHERE c.batch_name = "
    "b.batch_name AND c.source_app_id IS NOT DISTINCT FROM b.source_app_id AND c.status = 'COMPLETED' AND "
    "c.ended_at < b.started_at) AS last_completed_batch_id FROM bs b WHERE b.status IN ('FAILED', 'RUNNING')"
)

LEDGER_EXTREMES_SQL = (
    "SELECT (SELECT max(batch_id) FROM batch_events) AS max_batch_id, (SELECT max(job_id) FROM job_events) AS max_job_id, "
    "(SELECT max(src_extr_end_date) FROM batch_events WHERE batch_status = 'COMPLETED') AS max_completed_end, "
    "(SELECT max(depth) FROM job_config) AS max_depth, "
    "(SELECT min(tbl_max_records) FROM job_config WHERE tbl_max_records > 0) AS min_chunk_rows"
)

# SQL text fragments: a backslash-n pair, and one single quote written as a doubled quote.
_BACKSLASH_N = "'" + "\\" + "n'"
_QUOTE = "''''"


def _clean_sql(x: str) -> str:
    return f"replace(replace(replace({x}, {_BACKSLASH_N}, ''), {_QUOTE}, ''), ':,', '.')"


ERROR_CONTEXT_SQL = (
    "SELECT log_path, count(*) AS windows, '[' || string_agg(w, ', ' ORDER BY line_no) || ']' AS summary FROM ("
    f"SELECT log_path, line_no, '[' || array_to_string(list_filter([{_clean_sql('line')}, {_clean_sql('l1')}, "
    f"{_clean_sql('l2')}], lambda x: x IS NOT NULL), ', ') || ']' AS w FROM (SELECT log_path, line_no, line, "
    "lead(line, 1) OVER w AS l1, lead(line, 2) OVER w AS l2 FROM log_lines WINDOW w AS (PARTITION BY log_path "
    "ORDER BY line_no)) WHERE contains(line, 'ERROR')) GROUP BY log_path"
)

ERROR_LOG_SQL = (
    f"WITH ec AS ({ERROR_CONTEXT_SQL}), fa AS (SELECT job_id, try_number, arg_max(batch_id, event_time) AS batch_id, "
    "arg_max(task_id, event_time) AS job_name FROM job_events WHERE job_status = 'FAILED' GROUP BY ALL) "
    "SELECT fa.job_id, fa.try_number, fa.batch_id, fa.job_name, ec.summary AS job_log_summary FROM fa LEFT JOIN ec ON "
    "contains(ec.log_path, 'run_id=scheduled__' || fa.batch_id || '/task_id=' || fa.job_name || '/attempt=' || "
    "fa.try_number || '.log')"
)

LATEST_FAILURE_SQL = (
    "WITH j AS (SELECT job_id, batch_id, task_id FROM job_events WHERE job_status = 'FAILED' ORDER BY job_id DESC, "
    "event_time DESC LIMIT 1), f AS (SELECT log_path, max(modified_at) AS m FROM log_lines GROUP BY log_path) "
    "SELECT j.job_id, j.batch_id, j.task_id, (SELECT log_path FROM f WHERE contains(f.log_path, 'run_id=scheduled__' || "
    "j.batch_id || '/task_id=' || j.task_id || '/') ORDER BY m DESC, log_path DESC LIMIT 1) AS log_path FROM j"
)

JOB_DURATION_ANOMALIES_SQL = (
    "WITH a AS (SELECT job_id, try_number, min(event_time) FILTER (WHERE job_status = 'RUNNING') AS s, "
    "max(event_time) FILTER (WHERE job_status = 'COMPLETED') AS d, arg_max(job_name, event_time) AS job_name "
    "FROM job_events GROUP BY job_id, try_number HAVING d IS NOT NULL), "
    "b AS (SELECT *, (epoch_us(d) - epoch_us(s)) / 1e6 AS duration_s FROM a), "
    "m AS (SELECT job_name, avg(duration_s) AS mu, stddev_pop(duration_s) AS sd, count(duration_s) AS k FROM b GROUP BY ALL) "
    "SELECT job_id, try_number, job_name, duration_s, CASE WHEN sd > 0 AND k >= 5 THEN (duration_s - mu) / sd END AS z, "
    "coalesce(abs(z) > 3, false) AS is_anomaly FROM b JOIN m USING (job_name)"
)

EXPIRED_FILES_SQL = (
    "SELECT file_name AS path, 'data' AS kind, max(landed_at) AS modified_at FROM aging_lines_landed GROUP BY ALL "
    f"HAVING max(landed_at) < {_AS_OF_SQL} - INTERVAL 2 DAY AND NOT ends_with(file_name, '.txt') "
    "UNION ALL SELECT log_path, 'log', max(modified_at) FROM log_lines GROUP BY ALL "
    f"HAVING max(modified_at) < {_AS_OF_SQL} - INTERVAL 7 DAY"
)

EXTRACT_WINDOW_GAPS_SQL = (
    "SELECT source_app_id, batch_id, previous_batch_id, previous_end, window_start, "
    "date_diff('second', previous_end, window_start) AS gap_seconds FROM (SELECT source_app_id, batch_id, "
    "lag(batch_id) OVER w AS previous_batch_id, lag(src_extr_end_date) OVER w AS previous_end, "
    f"src_extr_start_date AS window_start FROM ({_BATCH_STATE_SQL}) WHERE batch_name = 'EXTRACT_INCR' AND "
    "status = 'COMPLETED' WINDOW w AS (PARTITION BY source_app_id, batch_name ORDER BY batch_id)) "
    "WHERE window_start > previous_end"
)
