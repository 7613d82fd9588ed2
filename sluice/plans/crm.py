"""CRM snapshot jobs: deals, organizations, persons and products per tenant and slice.

A snapshot keeps the newest pulled version of each record (key tenant, slice, id), conforms it
to the entity's manifest, turns reference fields into ids or JSON text, and replaces the
tenant/slice partitions of the entity's table. Everything runs as one lazy plan per entity with a
single keyed shuffle for the version pick; the result is staged before any target partition is
replaced.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import functions as fx
from sluice.operators.dedup import latest_per_key, newest_first
from sluice.operators.merge import merge_upsert, new_rows
from sluice.schemas import DEALS, ENTITIES, ORGANIZATIONS, PERSONS, PRODUCTS, Entity
from sluice.session import new_location
from sluice.sources import fs, warehouse
from sluice.sources.rest import recorded_records
from sluice.sources.tables import read_table

KEY = ["tenant", "slice", "id"]
TENANTS = ("US", "CANADA")
# Slices each entity's tables are kept in.
ENTITY_SLICES = {
    "deals": ("HIST", "ACTIVE", "INACTIVE"),
    "organizations": ("HIST", "ACTIVE", "INACTIVE"),
    "persons": ("HIST", "ACTIVE", "INACTIVE"),
    "products": ("HIST", "ACTIVE"),
}
CUTOFF = "2024-04-01 00:00:00"


def _field_rules(entity: Entity) -> dict:
    """Per-column transform of a pulled record into its snapshot form."""
    rules = {c: fx.unwrap_ref for c in entity.unwrap}
    if entity is ORGANIZATIONS:
        rules["owner_id"] = fx.raw_json           # kept as received, as JSON text
    if entity is PERSONS:
        rules["next_activity_time"] = fx.json_string
        rules["picture_id"] = lambda c: fx.default_field(c, "file_size", 0)
    if entity is PRODUCTS:
        rules["prices"] = fx.json_text
    return rules


def conform(df: DataFrame, entity: Entity, lead=("tenant", "slice")) -> DataFrame:
    """Select the manifest columns in order: unknown fields dropped, missing ones null-filled,
    reference and nested fields transformed, every column cast to its declared type."""
    rules = _field_rules(entity)
    exprs = [F.col(c) for c in lead]
    for name, dtype in entity.manifest:
        if name not in df.columns:
            e = F.lit(None)
        elif name in rules:
            e = rules[name](F.col(name))
        else:
            e = F.col(name)
        exprs.append(e.cast(dtype).alias(name))
    return df.select(*exprs)


def snapshot_order(entity: Entity, across_slices: bool = False, scans: bool = False):
    """Newest row wins: greatest update_time (null lowest), later fetched_at, greater page_start,
    greater page_pos; then slice (when picking across slices) and pull_status ascending; then, with
    ``scans``, the greater scan_id."""
    asc = (("slice",) if across_slices else ()) + (("pull_status",) if entity.status_pulls else ())
    return newest_first("update_time", ("fetched_at", "page_start", "page_pos"), asc) + ([F.col("scan_id").desc()] if scans else [])


def pulls(spark: SparkSession, base_dir: str, entity: Entity) -> DataFrame:
    return read_table(spark, base_dir, entity.table)


def union_pulls(*pulled: DataFrame | None) -> DataFrame:
    """Concatenate separate pulls of one entity (deals come as a ``deleted`` and an
    ``all_not_deleted`` pull); a missing pull counts as empty."""
    present = [p for p in pulled if p is not None]
    if not present:
        raise ValueError("no pull to union")
    out = present[0]
    for p in present[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def snapshot(entity: Entity, pulled: DataFrame) -> DataFrame:
    """One conformed row per (tenant, slice, id): the newest pulled version. Pulls of several scans
    may carry a ``scan_id``, which settles what is equal otherwise."""
    return conform(latest_per_key(pulled, KEY, snapshot_order(entity, scans="scan_id" in pulled.columns)), entity)


def current(entity: Entity, pulled: DataFrame) -> DataFrame:
    """Newest raw pull row per (tenant, id) across slices (and both deal status pulls)."""
    return latest_per_key(pulled, ["tenant", "id"], snapshot_order(entity, across_slices=True))


def current_conformed(entity: Entity, pulled: DataFrame) -> DataFrame:
    """Current rows per (tenant, id), transformed like the snapshot (ids unwrapped)."""
    return conform(current(entity, pulled), entity)


def _owned_partitions(entity: Entity, tenants, present) -> list[dict]:
    slices = set(ENTITY_SLICES[entity.name]) | {s for t, s in present if t in tenants}
    return [{"tenant": t, "slice": s} for t in tenants for s in sorted(slices)]


def run_snapshot(spark: SparkSession, entity: Entity, pulled: DataFrame, target: str,
                 tenants=TENANTS, mode: str = "replace") -> DataFrame:
    """Run one entity's snapshot job into the table at ``target`` and return staged row counts
    (tenant, slice, staged_rows).

    ``replace`` (the default) rebuilds every tenant/slice partition of the named tenants, also
    those that get no rows. ``append_new`` keeps the table and appends only records whose key
    is not there yet, deduplicated. When a table already exists the new rows are fully staged
    before any of it changes; a first load writes the new table directly.
    """
    tenants = tuple(tenants)
    pulled = pulled.filter(F.col("tenant").isin(*tenants))
    if mode == "append_new":
        columns = warehouse.schema_ddl(snapshot(entity, pulled), ("tenant", "slice"))
        existing = spark.table(warehouse.ensure_table(spark, target, columns, ("tenant", "slice"))).select(*KEY)
        pulled = new_rows(pulled, existing, KEY)
    elif mode != "replace":
        raise ValueError(f"unknown mode {mode!r}")
    if mode == "replace" and not fs.exists(spark, target):
        # A first load replaces nothing, so the snapshot goes straight into the new table.
        warehouse.append_rows(spark, snapshot(entity, pulled), target, ("tenant", "slice"))
        written = warehouse.read_table(spark, target, ["tenant", "slice"])
        rows = written.groupBy("tenant", "slice").agg(F.count(F.lit(1)).alias("staged_rows")).collect()
        return spark.createDataFrame(rows, "tenant string, slice string, staged_rows bigint")
    staged = warehouse.stage(spark, snapshot(entity, pulled), new_location(spark, f"stage-{entity.name}"))
    # One row per tenant and slice present: a handful of rows, kept for the run report.
    rows = staged.groupBy("tenant", "slice").agg(F.count(F.lit(1)).alias("staged_rows")).collect()
    counts = spark.createDataFrame(rows, "tenant string, slice string, staged_rows bigint")
    present = {(r["tenant"], r["slice"]) for r in rows}
    if mode == "replace":
        warehouse.replace_partitions(spark, staged, target, ("tenant", "slice"),
                                     _owned_partitions(entity, tenants, present), present)
    else:
        warehouse.append_rows(spark, staged, target, ("tenant", "slice"))
    return counts


def _snapshot_query(spark: SparkSession, base_dir: str, entity: Entity) -> DataFrame:
    target = new_location(spark, entity.name)
    run_snapshot(spark, entity, pulls(spark, base_dir, entity), target)
    return warehouse.read_table(spark, target, ["tenant", "slice"] + entity.columns)


def sync_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal snapshot: both status pulls together, ids unwrapped, newest version per key."""
    return _snapshot_query(spark, base_dir, DEALS)


def recorded_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deal records of all complete scans among the recorded API responses, typed like a pull."""
    schema = DEALS.pull_schema().split("`pull_status` string, ", 1)[1]
    return recorded_records(read_table(spark, base_dir, "api_pages"), schema)


def pull_deals_from_api(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole deal pull: follow every scan's pages, then run the snapshot job over their records.

    All pages are read, and the records staged, before any tenant's or slice's table changes. The
    staged rows of each tenant are in the ``pull_report`` table beside the deals.
    """
    root = new_location(spark, "deal-pull")
    counts = run_snapshot(spark, DEALS, recorded_deals(spark, base_dir).checkpoint(eager=True), os.path.join(root, "deals"))
    feed_counts(DEALS, counts).groupBy("entity", "tenant_label").agg(F.sum("staged_rows").alias("staged_rows")).write.parquet(
        os.path.join(root, "pull_report"))
    return warehouse.read_table(spark, os.path.join(root, "deals"), ["tenant", "slice"] + DEALS.columns)


def sync_organizations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organization snapshot: owner kept as JSON text."""
    return _snapshot_query(spark, base_dir, ORGANIZATIONS)


def sync_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person snapshot: org and owner ids unwrapped, next activity time as JSON, picture size defaulted."""
    return _snapshot_query(spark, base_dir, PERSONS)


def sync_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product snapshot: prices as JSON text, owner id unwrapped."""
    return _snapshot_query(spark, base_dir, PRODUCTS)


def split_by_flag(history: DataFrame, flag: str = "active_flag") -> DataFrame:
    """Route history rows to ACTIVE (flag true) or INACTIVE (flag false); a null flag goes nowhere."""
    return (
        history.withColumn("target_slice", F.when(F.col(flag), F.lit("ACTIVE")).when(~F.col(flag), F.lit("INACTIVE")))
        .filter(F.col("target_slice").isNotNull())
    )


def run_product_split(spark: SparkSession, products_table: str, target: str, tenants=TENANTS) -> DataFrame:
    """Overwrite the ACTIVE and INACTIVE product tables of the tenants from the HIST partition.

    Both targets are replaced on every run (also when empty), so rows never pile up.
    """
    hist = warehouse.read_table(spark, products_table, ["tenant", "slice"] + PRODUCTS.columns)
    hist = hist.filter((F.col("slice") == "HIST") & F.col("tenant").isin(*tenants))
    routed = split_by_flag(hist).drop("slice").withColumnRenamed("target_slice", "slice")
    routed = routed.select("tenant", "slice", *PRODUCTS.columns)
    staged = warehouse.stage(spark, routed, new_location(spark, "stage-product-split"))
    parts = [{"tenant": t, "slice": s} for t in tenants for s in ("ACTIVE", "INACTIVE")]
    warehouse.replace_partitions(spark, staged, target, ("tenant", "slice"), parts)
    return staged


def split_product_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product history routed to ACTIVE / INACTIVE by active_flag."""
    products = new_location(spark, "products")
    run_snapshot(spark, PRODUCTS, pulls(spark, base_dir, PRODUCTS), products)
    target = new_location(spark, "products-split")
    run_product_split(spark, products, target)
    out = warehouse.read_table(spark, target, ["tenant", "slice"] + PRODUCTS.columns)
    return out.withColumnRenamed("slice", "target_slice")


def feed_counts(entity: Entity, counts: DataFrame) -> DataFrame:
    """Run-report rows: entity label, tenant label, slice and staged rows."""
    return counts.select(
        F.lit(entity.label).alias("entity"), fx.tenant_label("tenant").alias("tenant_label"),
        "slice", F.col("staged_rows").cast("bigint"),
    )


def feed_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows per entity, tenant and slice after the four snapshot jobs.

    Counts come from the snapshot plans directly (one aggregate per entity, no table writes).
    """
    frames = []
    for entity in (DEALS, ORGANIZATIONS, PERSONS, PRODUCTS):
        snap = snapshot(entity, pulls(spark, base_dir, entity))
        counts = snap.groupBy("tenant", "slice").agg(F.count(F.lit(1)).alias("staged_rows"))
        frames.append(feed_counts(entity, counts))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _split_at_cutoff(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF):
    raw = pulls(spark, base_dir, DEALS)
    ts = F.lit(cutoff).cast("timestamp_ntz")
    return raw.filter(F.col("fetched_at") < ts), raw.filter(F.col("fetched_at") >= ts)


def merge_upsert_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned upsert of the deals fetched after the cutoff into the snapshot taken before it.

    The target is written, the merged contents go to a new location, and the new location is
    what the query returns (the switch). Merging the same stage again gives the same table.
    """
    before, after = _split_at_cutoff(spark, base_dir)
    target_loc = new_location(spark, "deals")
    run_snapshot(spark, DEALS, before, target_loc)
    cols = ["tenant", "slice"] + DEALS.columns
    target = warehouse.read_table(spark, target_loc, cols)
    merged = merge_upsert(target, snapshot(DEALS, after), KEY, version="update_time")
    new_loc = new_location(spark, "deals")
    merged.write.partitionBy("tenant", "slice").parquet(new_loc)
    return spark.read.schema(merged.schema).parquet(new_loc).select(*cols)


def sync_deals_append_new(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append mode: only deals whose key is not yet in the table are added after the cutoff."""
    before, after = _split_at_cutoff(spark, base_dir)
    target = new_location(spark, "deals")
    run_snapshot(spark, DEALS, before, target)
    run_snapshot(spark, DEALS, after, target, mode="append_new")
    return warehouse.read_table(spark, target, ["tenant", "slice"] + DEALS.columns)


def reconcile_deleted_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag loaded deal keys missing from the later key-only snapshot."""
    from sluice.operators.merge import reconcile_deletes

    before, after = _split_at_cutoff(spark, base_dir)
    return reconcile_deletes(before.select(*KEY), after.select(*KEY), KEY)


def prune_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """HIST snapshot deals whose (tenant, id) has no ACTIVE row."""
    raw = pulls(spark, base_dir, DEALS)
    hist = latest_per_key(raw.filter(F.col("slice") == "HIST"), KEY, snapshot_order(DEALS))
    active = raw.filter(F.col("slice") == "ACTIVE").select("tenant", "id").distinct()
    return hist.join(active, ["tenant", "id"], "left_anti").select("tenant", "id", "update_time")


def run_crm_sync(spark: SparkSession, base_dir: str, warehouse_root: str, requested=None,
                 quarantine: bool = False) -> DataFrame:
    """The CRM track: every enabled (entity, tenant) feed, then the product split.

    ``requested`` lists (entity, tenant) pairs to run; a pair without an enabled feed fails the run
    before anything is written. By default every enabled feed runs. With ``quarantine``, deal rows
    that break the declared contract go to ``<warehouse_root>/deal_quarantine`` first and the deal
    snapshot reads only the good rows; the counts per reason are then in
    ``<warehouse_root>/deal_quarantine_report``. Returns the run report rows.
    """
    from sluice.plans.config import enabled_feed_pairs, require_feeds

    enabled = enabled_feed_pairs(spark, base_dir)
    wanted = enabled if requested is None else [tuple(p) for p in requested]
    require_feeds(enabled, wanted)
    def run_entity(name: str, entity: Entity, tenants: tuple) -> DataFrame:
        table = os.path.join(warehouse_root, name)
        pulled = pulls(spark, base_dir, entity)
        if quarantine and entity is DEALS:
            from sluice.plans.crm_reports import run_deal_quarantine

            pulled, report = run_deal_quarantine(spark, pulled, os.path.join(warehouse_root, "deal_quarantine"))
            report.write.mode("overwrite").parquet(os.path.join(warehouse_root, "deal_quarantine_report"))
        counts = run_snapshot(spark, entity, pulled, table, tenants)
        if entity is PRODUCTS:
            run_product_split(spark, table, os.path.join(warehouse_root, "products_split"), tenants)
        return feed_counts(entity, counts)

    todo = [(name, entity, tuple(t for e, t in wanted if e == name)) for name, entity in ENTITIES.items()]
    todo = [job for job in todo if job[2]]
    # The entity jobs touch separate tables, so they are submitted together and Spark runs
    # their stages side by side.
    with ThreadPoolExecutor(max_workers=max(1, len(todo))) as pool:
        reports = list(pool.map(lambda job: run_entity(*job), todo))
    if not reports:
        return spark.createDataFrame([], "entity string, tenant_label string, slice string, staged_rows bigint")
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def crm_sync_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every enabled CRM feed into a fresh warehouse and return the run report."""
    return run_crm_sync(spark, base_dir, new_location(spark, "crm"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the snapshot queries return, over views named like
# the source tables. Tests compare the Spark jobs with these.

def _sql_unwrap(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches(trim({x}), '^-?[0-9]+$') THEN TRY_CAST(trim({x}) AS BIGINT) "
        f"WHEN starts_with(trim({x}), '{{') THEN TRY_CAST(json_extract_string(trim({x}), '$.value') AS BIGINT) END)"
    )


def _sql_column(entity: Entity, name: str) -> str:
    if name in entity.unwrap:
        return f"{_sql_unwrap(name)} AS {name}"
    if entity is ORGANIZATIONS and name == "owner_id":
        return "coalesce(owner_id, 'null') AS owner_id"
    if entity is PERSONS and name == "next_activity_time":
        return "CASE WHEN next_activity_time IS NULL THEN 'null' ELSE to_json(next_activity_time)::VARCHAR END AS next_activity_time"
    if entity is PERSONS and name == "picture_id":
        return ("CASE WHEN picture_id IS NULL THEN NULL ELSE struct_pack(item_type := picture_id.item_type, "
                "file_size := coalesce(picture_id.file_size, 0), active_flag := picture_id.active_flag) END AS picture_id")
    if entity is PRODUCTS and name == "prices":
        return "coalesce(to_json(prices)::VARCHAR, 'null') AS prices"
    return f'"{name}"'


def _sql_order(entity: Entity, across_slices: bool = False) -> str:
    order = "update_time DESC NULLS LAST, fetched_at DESC, page_start DESC, page_pos DESC"
    if across_slices:
        order += ", slice ASC"
    if entity.status_pulls:
        order += ", pull_status ASC"
    return order


def _snapshot_sql(entity: Entity) -> str:
    cols = ", ".join(_sql_column(entity, c) for c in entity.columns)
    return (
        f"SELECT tenant, slice, {cols} FROM (SELECT *, row_number() OVER (PARTITION BY tenant, slice, id "
        f"ORDER BY {_sql_order(entity)}) AS rn FROM {entity.table}) WHERE rn = 1"
    )


SYNC_DEALS_SQL = _snapshot_sql(DEALS)
SYNC_ORGANIZATIONS_SQL = _snapshot_sql(ORGANIZATIONS)
SYNC_PERSONS_SQL = _snapshot_sql(PERSONS)
SYNC_PRODUCTS_SQL = _snapshot_sql(PRODUCTS)

SPLIT_PRODUCT_HISTORY_SQL = (
    "SELECT tenant, CASE WHEN active_flag THEN 'ACTIVE' ELSE 'INACTIVE' END AS target_slice, "
    + ", ".join(PRODUCTS.columns)
    + f" FROM ({SYNC_PRODUCTS_SQL}) WHERE slice = 'HIST' AND active_flag IS NOT NULL"
)

FEED_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{e.label}' AS entity, CASE tenant WHEN 'US' THEN 'US' WHEN 'CANADA' THEN 'Canada' END AS tenant_label, "
    f"slice, count(*) AS staged_rows FROM ({_snapshot_sql(e)}) GROUP BY ALL"
    for e in (DEALS, ORGANIZATIONS, PERSONS, PRODUCTS)
)

_BEFORE = f"(SELECT * FROM deal_pulls WHERE fetched_at < TIMESTAMP '{CUTOFF}')"
_AFTER = f"(SELECT * FROM deal_pulls WHERE fetched_at >= TIMESTAMP '{CUTOFF}')"

_STALE = "((s.update_time IS NULL AND t.update_time IS NOT NULL) OR coalesce(s.update_time < t.update_time, false))"
MERGE_UPSERT_DEALS_SQL = (
    f"WITH tgt AS ({SYNC_DEALS_SQL.replace('FROM deal_pulls', 'FROM ' + _BEFORE)}), "
    f"stg AS ({SYNC_DEALS_SQL.replace('FROM deal_pulls', 'FROM ' + _AFTER)}) "
    f"SELECT s.* FROM stg s LEFT JOIN tgt t ON s.tenant = t.tenant AND s.slice = t.slice AND s.id = t.id "
    f"WHERE t.id IS NULL OR NOT {_STALE} "
    f"UNION ALL SELECT t.* FROM tgt t LEFT JOIN stg s ON s.tenant = t.tenant AND s.slice = t.slice AND s.id = t.id "
    f"WHERE s.id IS NULL OR {_STALE}"
)

SYNC_DEALS_APPEND_NEW_SQL = (
    f"WITH tgt AS ({SYNC_DEALS_SQL.replace('FROM deal_pulls', 'FROM ' + _BEFORE)}) "
    "SELECT * FROM tgt UNION ALL "
    + SYNC_DEALS_SQL.replace(
        "FROM deal_pulls",
        f"FROM (SELECT * FROM {_AFTER} a WHERE NOT EXISTS (SELECT 1 FROM tgt WHERE tgt.tenant = a.tenant "
        "AND tgt.slice = a.slice AND tgt.id = a.id))",
    )
)

RECONCILE_DELETED_DEALS_SQL = (
    f"SELECT DISTINCT b.tenant, b.slice, b.id, NOT EXISTS (SELECT 1 FROM {_AFTER} a WHERE a.tenant = b.tenant "
    f"AND a.slice = b.slice AND a.id = b.id) AS is_deleted FROM {_BEFORE} b"
)

PRUNE_HISTORY_SQL = (
    f"SELECT tenant, id, update_time FROM ({SYNC_DEALS_SQL}) h WHERE slice = 'HIST' AND NOT EXISTS "
    "(SELECT 1 FROM deal_pulls a WHERE a.slice = 'ACTIVE' AND a.tenant = h.tenant AND a.id = h.id)"
)


def _crm_sync_all_sql() -> str:
    from sluice.plans.config import ENABLED_FEEDS_SQL

    return (
        f"SELECT f.* FROM ({FEED_SUMMARY_SQL}) f WHERE EXISTS (SELECT 1 FROM ({ENABLED_FEEDS_SQL}) e WHERE "
        "e.entity = lower(f.entity) AND CASE e.tenant WHEN 'US' THEN 'US' ELSE 'Canada' END = f.tenant_label)"
    )


CRM_SYNC_ALL_SQL = _crm_sync_all_sql()

_FOLLOWING_SQL = (
    "CASE WHEN json_extract_string(body, '$.additional_data.pagination.more_items_in_collection') = 'true' "
    "THEN CAST(json_extract_string(body, '$.additional_data.pagination.next_start') AS BIGINT) END"
)
_API_RECORDS_SQL = (
    f"WITH RECURSIVE pages AS (SELECT scan_id, start, any_value(body) AS body, {_FOLLOWING_SQL.replace('body', 'any_value(body)')} AS following, "
    "any_value(tenant) AS tenant, any_value(slice) AS slice, any_value(pull_status) AS pull_status, any_value(fetched_at) AS fetched_at "
    "FROM api_pages GROUP BY scan_id, start), reached AS (SELECT * FROM pages WHERE start = 0 UNION SELECT p.* FROM reached r JOIN pages p "
    "ON p.scan_id = r.scan_id AND p.start = r.following AND r.following > r.start), "
    "whole AS (SELECT * FROM reached WHERE scan_id NOT IN (SELECT scan_id FROM reached WHERE coalesce(json_type(body, '$.data'), 'NULL') = 'NULL')) "
    "SELECT scan_id, tenant, slice, pull_status, fetched_at, start AS page_start, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS page_pos, "
    "unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS r FROM whole"
)


def _sql_member(name: str, dtype: str) -> str:
    """A record's manifest column: references keep their number or ``value``, the rest is cast."""
    if name in DEALS.unwrap:
        text = f"json_extract_string(r, '$.{name}')"
        return f"coalesce(TRY_CAST({text} AS BIGINT), TRY_CAST(json_extract_string(r, '$.{name}.value') AS BIGINT)) AS {name}"
    kind = {"timestamp_ntz": "TIMESTAMP", "string": "VARCHAR"}.get(dtype, dtype.upper())
    return f"CAST(json_extract_string(r, '$.{name}') AS {kind}) AS {name}"


PULL_DEALS_FROM_API_SQL = (
    f"SELECT tenant, slice, {', '.join(_sql_member(*c) for c in DEALS.manifest)} FROM ({_API_RECORDS_SQL}) "
    "QUALIFY row_number() OVER (PARTITION BY tenant, slice, CAST(json_extract_string(r, '$.id') AS BIGINT) ORDER BY "
    "CAST(json_extract_string(r, '$.update_time') AS TIMESTAMP) DESC NULLS LAST, fetched_at DESC, page_start DESC, page_pos DESC, pull_status ASC, scan_id DESC) = 1"
)
