"""Configuration lookups: run parameters, CRM feed switches and job lists.

Configuration tables are small and fixed in size, but every lookup is still a plain DataFrame
query; only a handful of decided (entity, tenant) pairs ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import functions as fx
from sluice.operators.merge import merge_insert_only
from sluice.sources.tables import read_table

CRM_ENTITIES = ("deals", "organizations", "persons", "products")

# Typed run parameters: (output column, parameter name, type).
PARAMS = [
    ("prune_days", "PRUNE_DAYS", "int"),
    ("no_of_rows", "NO_OF_ROWS", "bigint"),
    ("no_of_files", "NO_OF_FILES", "int"),
    ("source_app_id", "SOURCE_APP_ID", "bigint"),
    ("chunk_rows", "CHUNK_ROWS", "bigint"),
]


def _single_value(name_col, name: str, converted):
    """Aggregates resolving one parameter: its converted value when the track holds exactly one
    (repeats agreeing), else null. Returns (value, rows) columns."""
    hit = name_col == F.lit(name)
    conv = F.when(hit, converted)
    rows = F.count_if(hit)
    nulls = F.count_if(hit & converted.isNull())
    distinct = F.count_distinct(conv)
    value = F.when((distinct == 1) & (nulls == 0), F.max(conv))
    return value, rows


def typed_params(params: DataFrame) -> DataFrame:
    """One row per track with typed parameters (see ``param_lookup``)."""
    name = F.col("parameter_name")
    v = F.trim(F.col("value"))
    mode_value, mode_rows = _single_value(name, "LOAD_TYPE", fx.load_mode(v))
    start = F.coalesce(fx.parse_ts(v, fx.ISO_TS_FORMAT), fx.parse_ts(v, fx.ISO_DATE_FORMAT))
    start_value, _ = _single_value(name, "SRC_EXTRACT_START_DATE", start)
    aggs = [
        F.when(mode_rows == 0, F.lit("INCR")).otherwise(mode_value).alias("load_type"),
        start_value.alias("src_extract_start"),
    ]
    for out, pname, dtype in PARAMS:
        val, _ = _single_value(name, pname, fx.strict_integer(v))
        aggs.append(val.cast(dtype).alias(out))
    return params.groupBy("track").agg(*aggs)


def param_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed run parameters of each extract track: load type (FULL only when exactly ``FULL``),
    extract start date, lookback days, row threshold, wave width, source application, chunk size."""
    return typed_params(read_table(spark, base_dir, "etl_params"))


def enabled_feed_rows(switches: DataFrame) -> DataFrame:
    """Distinct (entity, tenant) pairs switched on: disabled = 0, a known entity (case and white
    space ignored), tenant code 1 (US), 2 (CANADA) or 3 (both)."""
    entity = F.lower(F.trim(F.col("entity")))
    tenants = (
        F.when(F.col("tenant_code") == 1, F.array(F.lit("US")))
        .when(F.col("tenant_code") == 2, F.array(F.lit("CANADA")))
        .when(F.col("tenant_code") == 3, F.array(F.lit("US"), F.lit("CANADA")))
    )
    return (
        switches.filter((F.col("disabled") == 0) & entity.isin(*CRM_ENTITIES) & tenants.isNotNull())
        .select(entity.alias("entity"), F.explode(tenants).alias("tenant"))
        .distinct()
    )


def enabled_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which CRM feeds run."""
    return enabled_feed_rows(read_table(spark, base_dir, "feed_switches"))


def enabled_feed_pairs(spark: SparkSession, base_dir: str) -> list[tuple[str, str]]:
    """The enabled feeds as a driver-side list (at most four entities times two tenants)."""
    return sorted((r["entity"], r["tenant"]) for r in enabled_feeds(spark, base_dir).collect())


def require_feeds(enabled: list[tuple[str, str]], requested) -> None:
    """Fail the run when a requested (entity, tenant) has no enabled feed."""
    missing = [tuple(p) for p in requested if tuple(p) not in set(enabled)]
    if missing:
        raise ValueError(f"no enabled feed for {missing}")


def tenant_setting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entity and tenant, the US or CANADA value of the switch row with the greatest seq
    where that value is set (every row counts, whatever its switch or tenant code)."""
    sw = read_table(spark, base_dir, "feed_switches").withColumn("entity", F.lower(F.trim("entity")))
    per_entity = sw.filter(F.col("entity").isNotNull()).groupBy("entity").agg(
        F.max_by("us_value", F.when(F.col("us_value").isNotNull(), F.col("seq"))).alias("US"),
        F.max_by("canada_value", F.when(F.col("canada_value").isNotNull(), F.col("seq"))).alias("CANADA"),
    )
    return per_entity.unpivot("entity", ["US", "CANADA"], "tenant", "setting")


def pe_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-0 jobs whose trimmed name ends with the literal ``_PE`` (no wildcard, case-sensitive)."""
    jobs = read_table(spark, base_dir, "job_config")
    name = F.trim("job_name")
    return jobs.filter((F.col("depth") == 0) & name.endswith("_PE")).select(
        name.alias("job_name"), "batch_name"
    ).distinct()


def merge_insert_only_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert-only merge of the INCR job list into the shared list, keyed by exact job name."""
    jobs = read_table(spark, base_dir, "job_config").select("depth", "batch_name", "job_name", "tbl_max_records")
    incr = F.col("batch_name").endswith("_INCR")
    return merge_insert_only(jobs.filter(~incr), jobs.filter(incr), ["job_name"])


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

ENABLED_FEEDS_SQL = (
    "SELECT DISTINCT lower(trim(entity)) AS entity, t.tenant FROM feed_switches JOIN (VALUES ('US', 1), ('CANADA', 2)) "
    "t(tenant, code) ON tenant_code = t.code OR tenant_code = 3 WHERE disabled = 0 AND lower(trim(entity)) IN "
    "('deals', 'organizations', 'persons', 'products')"
)

TENANT_SETTING_SQL = " UNION ALL ".join(
    f"SELECT e.entity, '{tenant}' AS tenant, (SELECT {col} FROM feed_switches f WHERE lower(trim(f.entity)) = e.entity "
    f"AND {col} IS NOT NULL ORDER BY seq DESC LIMIT 1) AS setting FROM (SELECT DISTINCT lower(trim(entity)) AS entity "
    "FROM feed_switches WHERE entity IS NOT NULL) e"
    for tenant, col in (("US", "us_value"), ("CANADA", "canada_value"))
)

PE_JOBS_SQL = (
    "SELECT DISTINCT trim(job_name) AS job_name, batch_name FROM job_config WHERE depth = 0 AND ends_with(trim(job_name), '_PE')"
)

MERGE_INSERT_ONLY_JOBS_SQL = (
    "SELECT depth, batch_name, job_name, tbl_max_records FROM job_config WHERE NOT ends_with(batch_name, '_INCR') "
    "UNION ALL SELECT depth, batch_name, job_name, tbl_max_records FROM job_config s WHERE ends_with(batch_name, '_INCR') "
    "AND NOT EXISTS (SELECT 1 FROM job_config t WHERE NOT ends_with(t.batch_name, '_INCR') AND t.job_name = s.job_name)"
)
