"""ERP replication: change counts, extract planning, chunked extracts, landed-file loads.

Landed chunk files arrive as rows tagged with their file name and landing time. Sentinel rows
(id -1, one per chunk) mark the extract contract and never reach a target or a count. Loads are
keyed merges that keep the greatest version per line id, so applying batches one by one, all at
once, or twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice import functions as fx
from sluice.operators.dedup import latest_per_key
from sluice.operators.extract import add_sentinel, chunk_ranges, delta_filter, number_rows, sentinel_values
from sluice.operators.graph import resolve_links
from sluice.operators.merge import merge_upsert
from sluice.plans.config import typed_params
from sluice.schemas import AGING_LINE_DATES, AGING_LINE_NAMES
from sluice.session import new_location
from sluice.sources.tables import read_table

AS_OF = "2024-07-01 00:00:00"
AGING = "AGING_PERIOD_LINES"
COMBOS = "CODE_COMBINATIONS"
SENTINEL_ID = -1
DELETE_RECONCILIATION_JOB = "DELETE_REC_UPD"
LINE_KEY = "aging_period_line_id"


def _ts(text: str):
    return F.lit(text).cast("timestamp_ntz")


# ---------------------------------------------------------------------------------------------
# Landed aging-line files

def staged_lines(landed: DataFrame, keep_sentinels: bool = False) -> DataFrame:
    """Typed landed rows: both dates parsed from ``MM-dd-yyyy HH:mm:ss``, other text untouched,
    batch and chunk numbers taken from the file name; sentinel rows removed unless asked for."""
    out = landed.withColumns({c: fx.parse_ts(c) for c in AGING_LINE_DATES}).withColumns({
        "batch_id": fx.batch_from_file("file_name"), "chunk_no": fx.chunk_from_file("file_name"),
    })
    return out if keep_sentinels else out.filter(F.col(LINE_KEY) != SENTINEL_ID)


def landed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "aging_lines_landed")


def load_order():
    """Greatest last_update_date first, then the later landing, then the greater file name."""
    return [F.col("last_update_date").desc_nulls_last(), F.col("landed_at").desc(), F.col("file_name").desc()]


def merged_lines(staged: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Merge staged line rows into ``target`` (or an empty one): per line id the greatest
    last_update_date wins, ties to the later landing, then the greater file name."""
    cols = AGING_LINE_NAMES
    stage = latest_per_key(staged, [LINE_KEY], load_order()).select(*cols)
    if target is None:
        return stage
    return merge_upsert(target.select(*cols), stage, [LINE_KEY], version="last_update_date")


def incremental_load_aging_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """INCR load of every landed chunk file into the aging-line target."""
    from sluice.plans.cycles import run_incremental_load

    return run_incremental_load(spark, landed(spark, base_dir), new_location(spark, "aging_lines"))


def first_landed_batch(lines: DataFrame):
    """Scalar subquery: batch id of the earliest-landed file (ties to the smaller file name)."""
    files = lines.select("file_name", "landed_at").distinct().withColumn("b", fx.batch_from_file("file_name"))
    return files.agg(F.min_by("b", F.struct("landed_at", "file_name"))).scalar()


def full_load_rows(lines: DataFrame, batch) -> DataFrame:
    """FULL-mode contents: the data rows of one batch's files, one per line id."""
    staged = staged_lines(lines).filter(F.col("batch_id") == batch)
    order = [F.col("last_update_date").desc_nulls_last(), F.col("file_name").desc()]
    return latest_per_key(staged, [LINE_KEY], order).select(*AGING_LINE_NAMES)


def full_load_aging_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """FULL load: the target is emptied and reloaded from the earliest batch's files."""
    from sluice.plans.cycles import run_full_load

    lines = landed(spark, base_dir)
    target = new_location(spark, "aging_lines")
    run_full_load(spark, lines, first_landed_batch(lines), target, new_location(spark, "ledger"))
    return spark.read.parquet(target).select(*AGING_LINE_NAMES)


def replay_incremental_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each INCR batch inserted, updated and left unchanged, replayed in batch order.

    Set-based replay: the target before batch b holds, per line id, the greatest version of all
    earlier batches (updates only ever raise it), so each staged row is classified against a
    running maximum over that id's earlier batches; the target size is a running sum of inserts.
    """
    staged = staged_lines(landed(spark, base_dir))
    stage = latest_per_key(staged, ["batch_id", LINE_KEY],
                           [F.col("last_update_date").desc_nulls_last(), F.col("file_name").desc()])
    w = Window.partitionBy(LINE_KEY).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.count(F.lit(1)).over(w)
    prior = F.max("last_update_date").over(w)
    tagged = stage.select("batch_id", (seen == 0).alias("is_new"),
                          F.coalesce(F.col("last_update_date") > prior, F.lit(False)).alias("is_newer"))
    per_batch = tagged.groupBy("batch_id").agg(
        F.count_if("is_new").alias("inserted"),
        F.count_if(~F.col("is_new") & F.col("is_newer")).alias("updated"),
        F.count_if(~F.col("is_new") & ~F.col("is_newer")).alias("unchanged"),
    )
    # One row per batch: the running total runs over the batch list, not over data rows.
    total = F.sum("inserted").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0))
    return per_batch.select("batch_id", "inserted", "updated", "unchanged", total.cast("bigint").alias("target_rows"))


def landing_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed file: target table, apply order within the table, data and sentinel rows."""
    files = landed(spark, base_dir).groupBy("file_name").agg(
        F.count_if(F.col(LINE_KEY) != SENTINEL_ID).alias("data_rows"),
        F.count_if(F.col(LINE_KEY) == SENTINEL_ID).alias("sentinel_rows"),
        F.max("landed_at").alias("landed_at"),
    ).withColumn("table_name", fx.table_from_file("file_name"))
    w = Window.partitionBy("table_name").orderBy("file_name")
    return files.select("file_name", "table_name", F.row_number().over(w).cast("bigint").alias("file_no"),
                        "data_rows", "sentinel_rows", "landed_at")


def chunk_gaps(files: DataFrame) -> DataFrame:
    """Per table and batch: the chunk files present and the chunk numbers missing below the
    highest one (a chunk that never landed)."""
    per_batch = files.groupBy("table_name", "batch_id").agg(
        F.count_distinct("chunk_no").alias("chunks"), F.max("chunk_no").alias("last_chunk"),
        F.collect_set("chunk_no").alias("have"),
    )
    missing = F.array_except(F.sequence(F.lit(1).cast("bigint"), F.col("last_chunk")), F.col("have"))
    return per_batch.select("table_name", "batch_id", "chunks", "last_chunk", F.array_sort(missing).alias("missing"))


def landing_chunk_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed batches whose chunk files are not numbered 1..n without holes."""
    files = landed(spark, base_dir).select("file_name").distinct().select(
        fx.table_from_file("file_name").alias("table_name"), fx.batch_from_file("file_name").alias("batch_id"),
        fx.chunk_from_file("file_name").alias("chunk_no"))
    return chunk_gaps(files).filter(F.size("missing") > 0)


def sentinel_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files breaking the extract contract: not exactly one sentinel, or data newer than the run."""
    rows = staged_lines(landed(spark, base_dir), keep_sentinels=True)
    is_sentinel = F.col(LINE_KEY) == SENTINEL_ID
    per_file = rows.groupBy("file_name").agg(
        F.count_if(is_sentinel).alias("sentinel_rows"),
        F.max(F.when(is_sentinel, F.col("last_update_date"))).alias("sentinel_time"),
        F.max(F.when(~is_sentinel, F.col("last_update_date"))).alias("max_data_time"),
    )
    ok = (F.col("sentinel_rows") == 1) & F.coalesce(
        F.col("max_data_time") <= fx.plus_days("sentinel_time", 1), F.col("max_data_time").isNull()
    )
    return per_file.select("file_name", "sentinel_rows", "sentinel_time", "max_data_time", ok.alias("ok"))


def late_aging_rows(spark: SparkSession, base_dir: str, overlap_days: int = 3) -> DataFrame:
    """Line versions that landed only thanks to the overlap: changed before their batch's window
    start plus the overlap, and not landed by any earlier batch."""
    rows = staged_lines(landed(spark, base_dir))
    starts = read_table(spark, base_dir, "batch_events").filter(F.col("batch_name") == "EXTRACT_INCR").groupBy(
        "batch_id").agg(F.max("src_extr_start_date").alias("window_start"))
    first = F.min("batch_id").over(Window.partitionBy(LINE_KEY, "last_update_date"))
    tagged = rows.withColumn("first_batch", first).join(starts, "batch_id", "left")
    late = (F.col("last_update_date") < fx.plus_days("window_start", overlap_days)) & (F.col("batch_id") == F.col("first_batch"))
    return tagged.filter(late).select("file_name", LINE_KEY, "batch_id", "last_update_date")


# ---------------------------------------------------------------------------------------------
# Source statistics and extract planning

def configured_tables(jobs: DataFrame, batch_name: str) -> DataFrame:
    """Distinct depth-0 job names of a batch, trimmed and upper-cased."""
    return jobs.filter((F.col("batch_name") == batch_name) & (F.col("depth") == 0)).select(
        fx.norm_upper("job_name").alias("table_name")).distinct()


def change_counts(code_combos: DataFrame, lines: DataFrame, begin, end) -> DataFrame:
    """(table_name, row_count) of changed source rows in [begin, end] for the tables we can read."""
    combos = delta_filter(code_combos.select("last_update_date"), "last_update_date", begin, end).agg(
        F.count(F.lit(1)).alias("row_count")).select(F.lit(COMBOS).alias("table_name"), "row_count")
    versions = staged_lines(lines).select(LINE_KEY, "last_update_date")
    aging = delta_filter(versions, "last_update_date", begin, end).distinct().agg(
        F.count(F.lit(1)).alias("row_count")).select(F.lit(AGING).alias("table_name"), "row_count")
    return combos.unionByName(aging)


def source_stats(spark: SparkSession, base_dir: str, as_of: str = AS_OF, track: str = "INCR") -> DataFrame:
    """Changed-row count per configured extract table, classified bulk when above NO_OF_ROWS."""
    params = typed_params(read_table(spark, base_dir, "etl_params")).filter(F.col("track") == track)
    begin = params.agg(F.max("src_extract_start")).scalar()
    threshold = params.agg(F.max("no_of_rows")).scalar()
    counts = change_counts(read_table(spark, base_dir, "code_combos"), landed(spark, base_dir), begin, _ts(as_of))
    tables = configured_tables(read_table(spark, base_dir, "job_config"), f"EXTRACT_{track}")
    stats = tables.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
    return stats.withColumn("is_bulk", F.col("row_count") > threshold)


def refresh_source_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the row-count table as a whole with this window's counts and return it."""
    location = new_location(spark, "row_counts")
    stats = source_stats(spark, base_dir)
    stats.write.mode("overwrite").parquet(location)
    return spark.read.schema(stats.schema).parquet(location)


def bulk_chunk_plan(stats: DataFrame, jobs: DataFrame, batch_name: str = "EXTRACT_INCR") -> DataFrame:
    """Row ranges per bulk table: M is the smallest positive configured chunk size of the table."""
    sizes = jobs.filter((F.col("batch_name") == batch_name) & (F.col("depth") == 0)).groupBy(
        fx.norm_upper("job_name").alias("table_name")).agg(
        F.min(F.when(F.col("tbl_max_records") > 0, F.col("tbl_max_records"))).alias("m"))
    bulk = stats.filter(F.col("is_bulk")).join(sizes, "table_name").filter(F.col("m").isNotNull())
    return bulk.select("table_name", F.explode(chunk_ranges(F.col("row_count"), F.col("m"))).alias("c")).select(
        "table_name", "c.chunk_no", "c.lo", "c.hi")


def chunk_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chunk ranges of every bulk table's extract."""
    return bulk_chunk_plan(source_stats(spark, base_dir), read_table(spark, base_dir, "job_config"))


def regular_extract_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Configured INCR extract tables that are neither bulk nor PE jobs."""
    stats = source_stats(spark, base_dir)
    keep = ~F.coalesce(F.col("is_bulk"), F.lit(False)) & ~F.col("table_name").endswith("_PE")
    return stats.filter(keep).select("table_name", "row_count")


def load_jobs(stats: DataFrame, jobs: DataFrame) -> DataFrame:
    """(mode, job_name): INCR loads every depth-0 table; FULL skips bulk tables, PE tables and the
    delete-reconciliation job."""
    cand = configured_tables(jobs, "LOAD_INCR").withColumnRenamed("table_name", "job_name")
    bulk = stats.filter(F.col("is_bulk")).select(F.col("table_name").alias("job_name"))
    full = cand.join(bulk, "job_name", "left_anti").filter(
        ~F.col("job_name").endswith("_PE") & (F.col("job_name") != DELETE_RECONCILIATION_JOB))
    return cand.select(F.lit("INCR").alias("mode"), "job_name").unionByName(
        full.select(F.lit("FULL").alias("mode"), "job_name"))


def load_job_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-0 tables a load run processes, for both modes."""
    return load_jobs(source_stats(spark, base_dir), read_table(spark, base_dir, "job_config"))


def run_report(stats: DataFrame) -> DataFrame:
    """One row: tables with and without changed rows, non-empty names by size (ties by name) and
    empty names in order. The lists hold one entry per configured table."""
    nonempty = F.col("row_count") > 0
    by_size = F.sort_array(F.collect_list(F.when(nonempty, F.struct((-F.col("row_count")).alias("k"), "table_name"))))
    empty = F.sort_array(F.collect_list(F.when(~nonempty, F.col("table_name"))))
    return stats.agg(
        F.count_if(nonempty).alias("nonempty_tables"), F.count_if(~nonempty).alias("empty_tables"),
        F.transform(by_size, lambda x: x["table_name"]).alias("by_size"), empty.alias("empty_names"),
    )


def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run report after a load, from the row-count table."""
    return run_report(source_stats(spark, base_dir))


def load_config(jobs: DataFrame) -> DataFrame:
    """Merge spec per load table, with ``conflict`` when the configuration is ambiguous."""
    spec = F.struct("tgt_table", "stg_table", "merge_condition")
    cfg = jobs.filter((F.col("batch_name") == "LOAD_INCR") & (F.col("depth") == 0)).groupBy(
        fx.norm_upper("job_name").alias("table_name")).agg(F.count_distinct(spec).alias("n"), F.max(spec).alias("s"))
    one = F.col("n") == 1
    return cfg.select("table_name", F.when(one, F.col("s")).alias("s"), (F.col("n") > 1).alias("conflict"))


def attach_load_config(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target, staging table and merge condition for every landed file."""
    files = landed(spark, base_dir).select("file_name").distinct().withColumn(
        "table_name", fx.table_from_file("file_name"))
    cfg = load_config(read_table(spark, base_dir, "job_config"))
    return files.join(cfg, "table_name", "left").select(
        "file_name", "table_name", F.col("s.tgt_table").alias("tgt_table"), F.col("s.stg_table").alias("stg_table"),
        F.col("s.merge_condition").alias("merge_condition"), F.coalesce("conflict", F.lit(False)).alias("conflict"))


# ---------------------------------------------------------------------------------------------
# Chunked extract of a bulk source table

EXTRACT_BEGIN = "2024-03-01 00:00:00"
EXTRACT_END = "2024-04-01 00:00:00"
EXTRACT_AS_OF = "2024-04-01 00:11:00"
EXTRACT_CHUNK_ROWS = 200


def staged_window(source: DataFrame, key: str, version: str, begin: str, end: str, location: str) -> DataFrame:
    """The change window of ``source``, numbered gaplessly by its unique key and written sorted by
    ``row_num``: a filter on row numbers reads only the files of its range."""
    numbered = number_rows(delta_filter(source, version, begin, end), key)
    numbered.repartitionByRange("row_num").sortWithinPartitions("row_num").write.parquet(location)
    return source.sparkSession.read.schema(numbered.schema).parquet(location)


def dates_as_text(df: DataFrame) -> DataFrame:
    """Every timestamp column as ``MM-dd-yyyy HH-mm-ss`` text."""
    return df.withColumns({f.name: F.date_format(f.name, fx.ERP_TS_FILE_FORMAT) for f in df.schema.fields
                           if f.dataType.typeName() in ("timestamp_ntz", "timestamp")})


def chunked_rows(source: DataFrame, key: str, version: str, begin: str, end: str, chunk_rows: int, as_of: str,
                 location: str, audit_cols=("creation_date", "last_update_date")) -> DataFrame:
    """The whole rows of a change window with ``row_num`` and ``chunk_no``, and one sentinel for each
    chunk: what ``delta_extract`` returns, dealt into chunks of ``chunk_rows``."""
    staged = staged_window(source, key, version, begin, end, location)
    chunks = max(1, -(-staged.count() // chunk_rows))
    values = sentinel_values(staged.schema, as_of, audit_cols, "row_num")
    sentinels = source.sparkSession.range(1, chunks + 1).select(
        *[values[c].alias(c) for c in staged.columns], F.col("id").alias("chunk_no"))
    rows = staged.withColumn("chunk_no", fx.ceil_div(F.col("row_num"), F.lit(chunk_rows)))
    return dates_as_text(rows.unionByName(sentinels))


def chunked_extract(source: DataFrame, key: str, version: str, begin: str, end: str, chunk_rows: int,
                    as_of: str, location: str) -> DataFrame:
    """Extract the change window of ``source`` as consecutive row-number chunks, each with its own
    sentinel row (row_num 0, key -1, dates as the run time), dates as ``MM-dd-yyyy HH-mm-ss``.

    The window is numbered once (gapless, by the unique key) and staged sorted by row number;
    a filter on ``chunk_no`` or ``row_num`` therefore reads only the files of its range. Any number
    of chunks takes the same single pass.
    """
    spark = source.sparkSession
    staged = staged_window(source.select(key, version), key, version, begin, end, location)
    n = staged.count()
    chunks = max(1, -(-n // chunk_rows))
    text = F.date_format(version, fx.ERP_TS_FILE_FORMAT)

    labelled = staged.select(fx.ceil_div(F.col("row_num"), F.lit(chunk_rows)).alias("chunk_no"), "row_num", key,
                             text.alias(version))
    sentinels = spark.range(1, chunks + 1).select(
        F.col("id").alias("chunk_no"), F.lit(0).cast("bigint").alias("row_num"), F.lit(SENTINEL_ID).cast("bigint").alias(key),
        F.date_format(_ts(as_of), fx.ERP_TS_FILE_FORMAT).alias(version))
    return labelled.unionByName(sentinels)


def delta_extract(source: DataFrame, key: str, version: str, begin: str, end: str, as_of: str,
                  lo: int = 1, hi: int | None = None, audit_cols=("creation_date", "last_update_date")) -> DataFrame:
    """The source-side extract of one change window: rows changed in [begin, end], numbered by
    ``key``, timestamps as ``MM-dd-yyyy HH-mm-ss`` text, plus one sentinel row (-1 numbers, ``X``
    text, ``as_of`` for the audit dates, 1900-01-01 for other dates); rows numbered in [lo, hi)
    and the sentinel are returned, the row number itself is dropped."""
    window = delta_filter(source, version, begin, end)
    numbered = add_sentinel(number_rows(window, key), as_of, audit_cols, "row_num")
    keep = (F.col("row_num") == 0) | (F.col("row_num") >= lo)
    if hi is not None:
        keep = (F.col("row_num") == 0) | ((F.col("row_num") >= lo) & (F.col("row_num") < hi))
    return dates_as_text(numbered.filter(keep)).drop("row_num")


def delta_extract_code_combos(spark: SparkSession, base_dir: str) -> DataFrame:
    """March 2024 changes of the account combinations as the extract query returns them: all 129
    columns, dates as text, and the sentinel row."""
    combos = read_table(spark, base_dir, "code_combos")
    return delta_extract(combos, "code_combination_id", "last_update_date", EXTRACT_BEGIN, EXTRACT_END, EXTRACT_AS_OF)


def chunked_extract_code_combos(spark: SparkSession, base_dir: str) -> DataFrame:
    """March 2024 changes of the account combinations, extracted in chunks of 200 rows."""
    combos = read_table(spark, base_dir, "code_combos")
    return chunked_extract(combos, "code_combination_id", "last_update_date", EXTRACT_BEGIN, EXTRACT_END,
                           EXTRACT_CHUNK_ROWS, EXTRACT_AS_OF, new_location(spark, "extract-code-combos"))


def alternate_account_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final account each combination posts to through its alternate links."""
    combos = read_table(spark, base_dir, "code_combos").select("code_combination_id", "alternate_code_combination_id")
    return resolve_links(combos, "code_combination_id", "alternate_code_combination_id")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_FMT = "'%m-%d-%Y %H:%M:%S'"
_BATCH = "CAST(regexp_extract(file_name, '_UCM([0-9]+)', 1) AS BIGINT)"
_TABLE = r"regexp_replace(regexp_replace(regexp_replace(file_name, '^.*/', ''), '\.csv$', ''), '^(.*)_UCM.*$', '\1')"
_LINE_COLS = ", ".join(
    f"try_strptime({c}, {_FMT}) AS {c}" if c in AGING_LINE_DATES else c for c in AGING_LINE_NAMES
)

INCREMENTAL_LOAD_AGING_LINES_SQL = (
    f"SELECT {_LINE_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY aging_period_line_id ORDER BY "
    f"try_strptime(last_update_date, {_FMT}) DESC NULLS LAST, landed_at DESC, file_name DESC) AS rn "
    "FROM aging_lines_landed WHERE aging_period_line_id <> -1) WHERE rn = 1"
)

FULL_LOAD_AGING_LINES_SQL = (
    f"SELECT {_LINE_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY aging_period_line_id ORDER BY "
    f"try_strptime(last_update_date, {_FMT}) DESC NULLS LAST, file_name DESC) AS rn FROM aging_lines_landed "
    f"WHERE aging_period_line_id <> -1 AND {_BATCH} = (SELECT {_BATCH} FROM aging_lines_landed "
    "ORDER BY landed_at, file_name LIMIT 1)) WHERE rn = 1"
)

REPLAY_INCREMENTAL_LOADS_SQL = (
    f"WITH s AS (SELECT batch_id, id, ts FROM (SELECT {_BATCH} AS batch_id, aging_period_line_id AS id, "
    f"try_strptime(last_update_date, {_FMT}) AS ts, row_number() OVER (PARTITION BY {_BATCH}, aging_period_line_id "
    f"ORDER BY try_strptime(last_update_date, {_FMT}) DESC NULLS LAST, file_name DESC) AS rn FROM aging_lines_landed "
    "WHERE aging_period_line_id <> -1) WHERE rn = 1), "
    "c AS (SELECT batch_id, id, ts, (SELECT max(ts) FROM s s2 WHERE s2.id = s.id AND s2.batch_id < s.batch_id) AS prior, "
    "EXISTS (SELECT 1 FROM s s2 WHERE s2.id = s.id AND s2.batch_id < s.batch_id) AS seen FROM s) "
    "SELECT batch_id, count(*) FILTER (WHERE NOT seen) AS inserted, count(*) FILTER (WHERE seen AND ts > prior) AS updated, "
    "count(*) FILTER (WHERE seen AND NOT coalesce(ts > prior, false)) AS unchanged, "
    "CAST(sum(count(*) FILTER (WHERE NOT seen)) OVER (ORDER BY batch_id) AS BIGINT) AS target_rows FROM c GROUP BY batch_id"
)

LANDING_FILE_INVENTORY_SQL = (
    "SELECT file_name, table_name, row_number() OVER (PARTITION BY table_name ORDER BY file_name) AS file_no, "
    f"data_rows, sentinel_rows, landed_at FROM (SELECT file_name, {_TABLE} AS table_name, "
    "count(*) FILTER (WHERE aging_period_line_id <> -1) AS data_rows, "
    "count(*) FILTER (WHERE aging_period_line_id = -1) AS sentinel_rows, max(landed_at) AS landed_at "
    "FROM aging_lines_landed GROUP BY file_name)"
)

SENTINEL_AUDIT_SQL = (
    "SELECT file_name, sentinel_rows, sentinel_time, max_data_time, (sentinel_rows = 1 AND (max_data_time IS NULL "
    "OR max_data_time <= sentinel_time + INTERVAL 1 DAY)) IS TRUE AS ok FROM (SELECT file_name, "
    "count(*) FILTER (WHERE aging_period_line_id = -1) AS sentinel_rows, "
    f"max(try_strptime(last_update_date, {_FMT})) FILTER (WHERE aging_period_line_id = -1) AS sentinel_time, "
    f"max(try_strptime(last_update_date, {_FMT})) FILTER (WHERE aging_period_line_id <> -1) AS max_data_time "
    "FROM aging_lines_landed GROUP BY file_name)"
)

LATE_AGING_ROWS_SQL = (
    f"WITH r AS (SELECT file_name, aging_period_line_id AS id, {_BATCH} AS batch_id, try_strptime(last_update_date, "
    f"{_FMT}) AS ts FROM aging_lines_landed WHERE aging_period_line_id <> -1), w AS (SELECT batch_id, "
    "max(src_extr_start_date) AS ws FROM batch_events WHERE batch_name = 'EXTRACT_INCR' GROUP BY batch_id) "
    "SELECT file_name, id AS aging_period_line_id, batch_id, ts AS last_update_date FROM r JOIN w USING (batch_id) "
    "WHERE ts < ws + INTERVAL 3 DAY AND NOT EXISTS (SELECT 1 FROM r r2 WHERE r2.id = r.id AND r2.ts = r.ts "
    "AND r2.batch_id < r.batch_id)"
)


def _stats_sql() -> str:
    from sluice.plans.ledger import PARAM_LOOKUP_SQL

    return (
        f"WITH p AS (SELECT * FROM ({PARAM_LOOKUP_SQL}) WHERE track = 'INCR'), "
        "t AS (SELECT DISTINCT upper(trim(job_name)) AS table_name FROM job_config WHERE batch_name = 'EXTRACT_INCR' AND depth = 0), "
        f"c AS (SELECT 'CODE_COMBINATIONS' AS table_name, count(*) AS row_count FROM code_combos WHERE last_update_date "
        f"BETWEEN (SELECT src_extract_start FROM p) AND TIMESTAMP '{AS_OF}' UNION ALL SELECT 'AGING_PERIOD_LINES', count(*) "
        f"FROM (SELECT DISTINCT aging_period_line_id, try_strptime(last_update_date, {_FMT}) AS ts FROM aging_lines_landed "
        f"WHERE aging_period_line_id <> -1) WHERE ts BETWEEN (SELECT src_extract_start FROM p) AND TIMESTAMP '{AS_OF}') "
        "SELECT t.table_name, coalesce(c.row_count, 0) AS row_count, coalesce(c.row_count, 0) > (SELECT no_of_rows FROM p) "
        "AS is_bulk FROM t LEFT JOIN c USING (table_name)"
    )


REFRESH_SOURCE_STATS_SQL = _stats_sql()

CHUNK_PLAN_SQL = (
    f"WITH s AS ({REFRESH_SOURCE_STATS_SQL}), m AS (SELECT upper(trim(job_name)) AS table_name, min(tbl_max_records) "
    "FILTER (WHERE tbl_max_records > 0) AS m FROM job_config WHERE batch_name = 'EXTRACT_INCR' AND depth = 0 GROUP BY 1), "
    "k AS (SELECT table_name, m, unnest(generate_series(1, greatest(CAST(ceil(row_count / m) AS BIGINT), 1))) AS chunk_no "
    "FROM s JOIN m USING (table_name) WHERE is_bulk AND m IS NOT NULL) "
    "SELECT table_name, chunk_no, 1 + (chunk_no - 1) * m AS lo, 1 + chunk_no * m AS hi FROM k"
)

REGULAR_EXTRACT_JOBS_SQL = (
    f"SELECT table_name, row_count FROM ({REFRESH_SOURCE_STATS_SQL}) WHERE is_bulk IS NOT TRUE "
    "AND NOT ends_with(table_name, '_PE')"
)

LOAD_JOB_LIST_SQL = (
    f"WITH s AS ({REFRESH_SOURCE_STATS_SQL}), c AS (SELECT DISTINCT upper(trim(job_name)) AS job_name FROM job_config "
    "WHERE batch_name = 'LOAD_INCR' AND depth = 0) SELECT 'INCR' AS mode, job_name FROM c UNION ALL "
    "SELECT 'FULL', job_name FROM c WHERE job_name NOT IN (SELECT table_name FROM s WHERE is_bulk) "
    "AND NOT ends_with(job_name, '_PE') AND job_name <> 'DELETE_REC_UPD'"
)

ATTACH_LOAD_CONFIG_SQL = (
    f"WITH f AS (SELECT DISTINCT file_name, {_TABLE} AS table_name FROM aging_lines_landed), "
    "c AS (SELECT upper(trim(job_name)) AS table_name, count(DISTINCT [tgt_table, stg_table, merge_condition]) AS n, "
    "max(tgt_table) AS tgt, max(stg_table) AS stg, max(merge_condition) AS mc FROM job_config "
    "WHERE batch_name = 'LOAD_INCR' AND depth = 0 GROUP BY 1) "
    "SELECT file_name, f.table_name, CASE WHEN n = 1 THEN tgt END AS tgt_table, CASE WHEN n = 1 THEN stg END AS stg_table, "
    "CASE WHEN n = 1 THEN mc END AS merge_condition, coalesce(n > 1, false) AS conflict FROM f LEFT JOIN c USING (table_name)"
)

ALTERNATE_ACCOUNT_RESOLUTION_SQL = (
    "WITH RECURSIVE e AS (SELECT c.code_combination_id AS cur, c.alternate_code_combination_id AS nxt, "
    "EXISTS (SELECT 1 FROM code_combos d WHERE d.code_combination_id = c.alternate_code_combination_id) AS ex "
    "FROM code_combos c), w AS (SELECT cur AS start, cur, 0 AS hops, [cur] AS path, CAST(NULL AS VARCHAR) AS outcome "
    "FROM e UNION ALL SELECT w.start, CASE WHEN e.nxt IS NOT NULL AND e.ex AND NOT list_contains(w.path, e.nxt) "
    "THEN e.nxt ELSE w.cur END, CASE WHEN e.nxt IS NULL OR NOT e.ex THEN w.hops ELSE w.hops + 1 END, "
    "list_append(w.path, e.nxt), CASE WHEN e.nxt IS NULL THEN (CASE WHEN w.hops = 0 THEN 'none' ELSE 'resolved' END) "
    "WHEN NOT e.ex THEN 'broken' WHEN list_contains(w.path, e.nxt) THEN 'cycle' END FROM w JOIN e ON e.cur = w.cur "
    "WHERE w.outcome IS NULL) SELECT start AS code_combination_id, CASE WHEN outcome = 'cycle' THEN start ELSE cur END "
    "AS resolved_id, CAST(hops AS INTEGER) AS hops, outcome FROM w WHERE outcome IS NOT NULL"
)

CHUNKED_EXTRACT_CODE_COMBOS_SQL = (
    "WITH w AS (SELECT code_combination_id, last_update_date, row_number() OVER (ORDER BY code_combination_id) AS rn "
    f"FROM code_combos WHERE last_update_date BETWEEN TIMESTAMP '{EXTRACT_BEGIN}' AND TIMESTAMP '{EXTRACT_END}'), "
    f"n AS (SELECT greatest(CAST(ceil(count(*) / {EXTRACT_CHUNK_ROWS}) AS BIGINT), 1) AS k FROM w) "
    f"SELECT CAST((rn - 1) // {EXTRACT_CHUNK_ROWS} + 1 AS BIGINT) AS chunk_no, rn AS row_num, code_combination_id, "
    "strftime(last_update_date, '%m-%d-%Y %H-%M-%S') AS last_update_date FROM w UNION ALL "
    f"SELECT k, 0, -1, strftime(TIMESTAMP '{EXTRACT_AS_OF}', '%m-%d-%Y %H-%M-%S') FROM "
    "(SELECT unnest(generate_series(1, (SELECT k FROM n))) AS k)"
)

LOAD_SUMMARY_SQL = (
    "SELECT count(*) FILTER (WHERE row_count > 0) AS nonempty_tables, count(*) FILTER (WHERE row_count = 0) AS empty_tables, "
    "coalesce(list(table_name ORDER BY row_count DESC, table_name) FILTER (WHERE row_count > 0), []) AS by_size, "
    f"coalesce(list(table_name ORDER BY table_name) FILTER (WHERE row_count = 0), []) AS empty_names FROM ({REFRESH_SOURCE_STATS_SQL})"
)


def _delta_extract_sql() -> str:
    from sluice.schemas import CODE_COMBO_COLUMNS

    def data(c, t):
        return f"strftime({c}, '%m-%d-%Y %H-%M-%S') AS {c}" if t == "timestamp_ntz" else c

    def sentinel(c, t):
        if t == "timestamp_ntz":
            when = EXTRACT_AS_OF if c in ("creation_date", "last_update_date") else "1900-01-01 00:00:00"
            return f"strftime(TIMESTAMP '{when}', '%m-%d-%Y %H-%M-%S') AS {c}"
        if t == "string":
            return f"'X' AS {c}"
        return f"CAST(-1 AS {t.upper()}) AS {c}"

    cols = CODE_COMBO_COLUMNS
    return (
        f"SELECT {', '.join(data(c, t) for c, t in cols)} FROM code_combos WHERE last_update_date BETWEEN "
        f"TIMESTAMP '{EXTRACT_BEGIN}' AND TIMESTAMP '{EXTRACT_END}' UNION ALL SELECT {', '.join(sentinel(c, t) for c, t in cols)}"
    )


DELTA_EXTRACT_CODE_COMBOS_SQL = _delta_extract_sql()

LANDING_CHUNK_GAPS_SQL = (
    "SELECT table_name, batch_id, count(DISTINCT chunk_no) AS chunks, max(chunk_no) AS last_chunk, "
    "list_sort(list_filter(generate_series(1, max(chunk_no)), lambda k: NOT list_contains(list(DISTINCT chunk_no), k))) "
    f"AS missing FROM (SELECT DISTINCT {_TABLE} AS table_name, {_BATCH} AS batch_id, CAST(regexp_extract(file_name, "
    "'_UCM[0-9]+_([0-9]+)', 1) AS BIGINT) AS chunk_no FROM aging_lines_landed) GROUP BY table_name, batch_id "
    "HAVING len(missing) > 0"
)
