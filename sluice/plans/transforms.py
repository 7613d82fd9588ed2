"""Derived warehouse tables: per-table SQL scripts and the dated fact rebuild.

A derived table is a SQL script per load type (``<table>.full.sql`` rebuilds from scratch,
``<table>.incr.sql`` recomputes only what changed since the window start). Scripts name their
inputs with ``IDENTIFIER(:param)`` and take values as named parameters, so one script serves any
table location. The date-range fact rebuild replaces exactly the rows inside its range.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.merge import rebuild_window
from sluice.plans import erp, ledger
from sluice.plans.config import typed_params
from sluice.plans.crm import current, pulls
from sluice.schemas import PERSONS
from sluice.sources.tables import read_table

SCRIPT_DIR = os.path.join(os.path.dirname(__file__), "sql")
AS_OF = ledger.AS_OF
FULL_YEARS = 3


def script(table: str, load_type: str, script_dir: str = SCRIPT_DIR) -> str:
    """The FULL or INCR variant of a table's SQL script."""
    variant = "full" if load_type == "FULL" else "incr"
    with open(os.path.join(script_dir, f"{table}.{variant}.sql"), encoding="utf-8") as fh:
        return fh.read()


def sql_transform(spark: SparkSession, table: str, load_type: str, inputs: dict[str, DataFrame], args: dict,
                  script_dir: str = SCRIPT_DIR) -> DataFrame:
    """Run a derived table's script for ``load_type`` over ``inputs`` (registered as temporary
    views under fresh names, passed to the script as ``IDENTIFIER`` parameters) with ``args``."""
    params = dict(args)
    views = []
    for param, df in inputs.items():
        view = f"{table}_{param}_{uuid.uuid4().hex[:12]}"
        df.createOrReplaceTempView(view)
        params[param] = view
        views.append(view)
    try:
        # The returned plan is resolved here, so the views are no longer needed afterwards.
        return spark.sql(script(table, load_type, script_dir), args=params)
    finally:
        for view in views:
            spark.catalog.dropTempView(view)


def last_extract_start(batches: DataFrame, track: str = "INCR"):
    """Scalar subquery: window start of the latest completed extract of the track."""
    done = batches.filter((F.col("batch_name") == f"EXTRACT_{track}") & (F.col("status") == "COMPLETED"))
    return done.agg(F.max_by("src_extr_start_date", "src_extr_end_date")).scalar()


def sql_transform_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aging-period summary built the way a daily INCR run builds it: the previous summary (FULL
    script over the lines as they were before the last window) refreshed by the INCR script for
    the periods changed since that window's start."""
    staged = erp.staged_lines(read_table(spark, base_dir, "aging_lines_landed"))
    lines = erp.merged_lines(staged)
    batches = ledger.batch_state(read_table(spark, base_dir, "batch_events"))
    since = spark.range(1).select(last_extract_start(batches).alias("s")).first()["s"]
    params = typed_params(read_table(spark, base_dir, "etl_params")).filter(F.col("track") == "INCR")
    load_type = params.first()["load_type"]
    # The newest versions from before the window; a line without a date was there all along.
    before = erp.merged_lines(staged.filter(F.coalesce(F.col("last_update_date") < F.lit(since), F.lit(True))))
    previous = sql_transform(spark, "aging_period_summary", "FULL", {"lines": before}, {})
    if load_type == "FULL":
        return sql_transform(spark, "aging_period_summary", "FULL", {"lines": lines}, {})
    return sql_transform(spark, "aging_period_summary", "INCR", {"lines": lines, "before": before, "previous": previous},
                         {"since": since})


def headcount(persons: DataFrame, start, end) -> DataFrame:
    """Per tenant and day in [start, end]: persons added on or before the day and not deleted by it.

    Adds and deletes are first reduced to signed counts per (tenant, day); the running total then
    runs over one row per calendar day of each tenant, never over person rows.
    """
    start, end = F.lit(start).cast("date"), F.lit(end).cast("date")
    adds = persons.select("tenant", F.to_date("add_time").alias("d"), F.lit(1).alias("n"))
    # A deletion dated before the addition takes effect with it, so a person never counts below zero.
    gone = F.greatest(F.to_date("delete_time"), F.to_date("add_time"))
    dels = persons.filter(F.col("delete_time").isNotNull()).select("tenant", gone.alias("d"), F.lit(-1).alias("n"))
    deltas = adds.unionByName(dels).groupBy("tenant", "d").agg(F.sum("n").alias("n"))
    base = deltas.filter(F.col("d") < start).groupBy("tenant").agg(F.sum("n").alias("base"))
    days = deltas.select("tenant").distinct().select("tenant", F.explode(F.sequence(start, end)).alias("day"))
    inside = deltas.filter(F.col("d").between(start, end)).withColumnRenamed("d", "day")
    grid = days.join(inside, ["tenant", "day"], "left").join(base, "tenant", "left")
    w = Window.partitionBy("tenant").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.coalesce(F.col("base"), F.lit(0)) + F.sum(F.coalesce(F.col("n"), F.lit(0))).over(w)
    return grid.select("tenant", "day", total.cast("bigint").alias("headcount"))


def rebuild_headcount(target: DataFrame, persons: DataFrame, load_type: str, batches: DataFrame,
                      as_of: str = AS_OF) -> DataFrame:
    """Rebuild the fact's rows for the run's range: the last three years in FULL mode, otherwise
    from the last completed extract's start to ``as_of``; rows outside the range stay."""
    end = F.to_date(F.lit(as_of))
    start = F.add_months(end, -12 * FULL_YEARS) if load_type == "FULL" else F.to_date(last_extract_start(batches))
    spark = persons.sparkSession
    start_v, end_v = spark.range(1).select(start.alias("s"), end.alias("e")).first()
    fresh = headcount(persons, start_v, end_v)
    return rebuild_window(target, fresh, "day", F.lit(start_v), F.lit(end_v))


def rebuild_headcount_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person headcount fact: a FULL build, then the INCR range rebuilt from the ledger's window."""
    persons = current(PERSONS, pulls(spark, base_dir, PERSONS)).select("tenant", "add_time", "delete_time")
    batches = ledger.batch_state(read_table(spark, base_dir, "batch_events"))
    full = rebuild_headcount(spark.createDataFrame([], "tenant string, day date, headcount bigint"), persons, "FULL", batches)
    return rebuild_headcount(full, persons, "INCR", batches)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

def _summary_sql() -> str:
    return (
        "SELECT aging_period_id, count(*) AS lines, min(days_start) AS first_day, max(days_to) AS last_day, "
        "count(*) FILTER (WHERE upper(trim(type)) = 'PAST') AS past_lines, max(last_update_date) AS last_change "
        f"FROM ({erp.INCREMENTAL_LOAD_AGING_LINES_SQL}) GROUP BY aging_period_id"
    )


SQL_TRANSFORM_SQL = _summary_sql()


def _headcount_sql() -> str:
    from sluice.plans.crm_reports import _current_sql

    p = _current_sql(PERSONS, "tenant, add_time, delete_time")
    return (
        f"WITH p AS {p}, d AS (SELECT t.tenant, CAST(unnest(generate_series(DATE '2021-07-01', DATE '2024-07-01', "
        "INTERVAL 1 DAY)) AS DATE) AS day FROM (SELECT DISTINCT tenant FROM p) t) SELECT d.tenant, d.day, "
        "(SELECT count(*) FROM p WHERE p.tenant = d.tenant AND CAST(p.add_time AS DATE) <= d.day AND "
        "(p.delete_time IS NULL OR CAST(p.delete_time AS DATE) > d.day)) AS headcount FROM d"
    )


REBUILD_HEADCOUNT_WINDOW_SQL = _headcount_sql()
