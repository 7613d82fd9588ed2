"""Data-quality checks and business reports over the CRM pulls.

Reports that need the current state of a record use the newest pull row per (tenant, id) across
slices, picked with a keyed ``row_number`` (partial top-1 before the shuffle). Aggregations are
plain ``groupBy`` so Spark combines map-side before shuffling; that keeps hot keys (one
organization owns a tenth of all deals) cheap.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice import functions as fx
from sluice.operators import dedup
from sluice.operators.joins import salted_join
from sluice.plans.crm import (
    KEY, _sql_order, _sql_unwrap, current, current_conformed, pulls,
)
from sluice.schemas import DEALS, ENTITIES, ORGANIZATIONS, PERSONS, PRODUCTS

AS_OF_DATE = "2024-07-01"


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _all_pulls(spark, base_dir, columns):
    """(entity, pull rows) for the four entities, restricted to ``columns``."""
    return [(name, pulls(spark, base_dir, e).select(*columns)) for name, e in ENTITIES.items()]


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record keys delivered more than once per entity, with row and distinct-version counts."""
    frames = [
        dedup.duplicate_keys(df, KEY).select(F.lit(name).alias("entity"), *KEY, "rows", "versions")
        for name, df in _all_pulls(spark, base_dir, KEY + ["update_time"])
    ]
    return _union(frames)


def oldest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least non-null update_time and row count per deal key."""
    return dedup.oldest_version(pulls(spark, base_dir, DEALS).select(*KEY, "update_time"), KEY)


def delete_oldest_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows surviving the literal oldest-version delete loop on the deal pulls."""
    cols = ["tenant", "slice", "pull_status", "id", "update_time", "fetched_at", "page_start", "page_pos"]
    return dedup.delete_oldest_versions(pulls(spark, base_dir, DEALS).select(*cols), KEY)


def cross_tenant_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids present in both tenants, per entity, with the row counts in each."""
    frames = []
    for name, df in _all_pulls(spark, base_dir, ["tenant", "id"]):
        counts = df.groupBy("id").agg(
            F.count_if(F.col("tenant") == "US").alias("us_rows"),
            F.count_if(F.col("tenant") == "CANADA").alias("canada_rows"),
        )
        frames.append(
            counts.filter((F.col("us_rows") > 0) & (F.col("canada_rows") > 0))
            .select(F.lit(name).alias("entity"), "id", "us_rows", "canada_rows")
        )
    return _union(frames)


def bad_deal_reason(df: DataFrame):
    """First broken rule of a raw deal pull row, or null when the row is good."""
    refs = DEALS.unwrap
    bad_ref = reduce(lambda a, b: a | b, [F.col(c).isNotNull() & fx.unwrap_ref(c).isNull() for c in refs])
    return (
        F.when(F.col("update_time").isNull(), F.lit("null_update_time"))
        .when(bad_ref, F.lit("bad_reference"))
        .when(~F.coalesce(F.col("status").isin("open", "won", "lost", "deleted"), F.lit(False)), F.lit("bad_status"))
        .when(F.col("value") < 0, F.lit("negative_value"))
    )


def split_quarantine(raw: DataFrame):
    """(good rows, bad rows with a ``reason``) of the raw deal pulls."""
    tagged = raw.withColumn("reason", bad_deal_reason(raw))
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


QUARANTINE_COLUMNS = ["tenant", "slice", "pull_status", "fetched_at", "page_start", "page_pos", "id", "reason"]


def run_deal_quarantine(spark: SparkSession, raw: DataFrame, quarantine: str):
    """Set bad raw deal rows aside before the snapshot job.

    Bad rows (whole records plus their reason) are appended to the quarantine table at
    ``quarantine``; returns the good rows for the snapshot job and the run report's count of
    quarantined rows per reason. Each row carries the ``run`` that set it aside.
    """
    good, bad = split_quarantine(raw)
    run = uuid.uuid4().hex
    bad = bad.withColumn("run", F.lit(run))
    bad.write.mode("append").parquet(quarantine)
    kept = spark.read.schema(bad.schema).parquet(quarantine).filter(F.col("run") == run)
    report = kept.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    return good, report


def quarantine_bad_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw deal rows breaking the declared contract, with the first reason, repeats kept, as
    written to a fresh quarantine table."""
    from sluice.session import new_location

    location = new_location(spark, "deal-quarantine")
    run_deal_quarantine(spark, pulls(spark, base_dir, DEALS), location)
    return spark.read.parquet(location).select(*QUARANTINE_COLUMNS)


# Raw reference fields per pull table.
REFERENCE_FIELDS = {
    "deal_pulls": ("creator_user_id", "user_id", "person_id", "org_id"),
    "person_pulls": ("org_id", "owner_id"),
    "org_pulls": ("owner_id",),
    "product_pulls": ("owner_id",),
}


def unwrap_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shapes of raw reference values per table and field (number, object with or without value,
    list, other), counted over all rows."""
    from sluice.sources.tables import read_table

    frames = []
    for table, fields in REFERENCE_FIELDS.items():
        df = read_table(spark, base_dir, table).select(*fields)
        stacked = df.unpivot([], list(fields), "field", "raw").filter(F.col("raw").isNotNull())
        frames.append(
            stacked.groupBy("field", fx.ref_shape("raw").alias("shape"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "field", "shape", "rows")
        )
    return _union(frames)


def stale_rows(df: DataFrame, keys) -> DataFrame:
    """Per tenant: rows that arrived after a strictly newer version of their key had been fetched.

    The running maximum of earlier fetches is computed in two levels so no window holds more than
    one key's fetches of one day: rows are first combined per (key, fetched_at, update_time);
    within each (key, fetch day) a window gives the maximum over that day's earlier fetches, and
    across days a window over one row per (key, day) gives the maximum of all earlier days.
    A record delivered very often therefore spreads over as many tasks as it has fetch days.
    """
    keys = list(keys)
    level1 = df.groupBy(*keys, "fetched_at", "update_time").agg(F.count(F.lit(1)).alias("n"))
    level1 = level1.withColumn("day", F.to_date("fetched_at"))
    per_fetch = level1.groupBy(*keys, "day", "fetched_at").agg(F.max("update_time").alias("mx"))
    in_day = Window.partitionBy(*keys, "day").orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, -1)
    per_fetch = per_fetch.withColumn("day_prior", F.max("mx").over(in_day))
    per_day = per_fetch.groupBy(*keys, "day").agg(F.max("mx").alias("day_max"))
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("days_prior", F.max("day_max").over(before)).drop("day_max")
    prior = per_fetch.join(per_day, keys + ["day"]).select(
        *keys, "fetched_at", F.greatest("day_prior", "days_prior").alias("prior_max"))
    joined = level1.join(prior, keys + ["fetched_at"])
    stale = F.coalesce(F.col("update_time") < F.col("prior_max"), F.lit(False))
    return joined.groupBy("tenant").agg(
        F.sum(F.when(stale, F.col("n")).otherwise(0)).alias("stale_rows"), F.sum("n").alias("total_rows")
    )


def stale_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pull rows fetched after a newer version of the same record, per entity and tenant."""
    frames = [
        stale_rows(df, KEY).select(F.lit(name).alias("entity"), "tenant", "stale_rows", "total_rows")
        for name, df in _all_pulls(spark, base_dir, KEY + ["fetched_at", "update_time"])
    ]
    return _union(frames)


def daily_change_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct record versions changed per entity, tenant and day of update_time."""
    frames = []
    for name, df in _all_pulls(spark, base_dir, ["tenant", "id", "update_time"]):
        versions = df.filter(F.col("update_time").isNotNull()).distinct()
        frames.append(
            versions.groupBy("tenant", F.to_date("update_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("changes"))
            .select(F.lit(name).alias("entity"), "tenant", "day", "changes")
        )
    return _union(frames)


def current_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current deal state per (tenant, id) with ids unwrapped."""
    return current_conformed(DEALS, pulls(spark, base_dir, DEALS))


def deal_funnel_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open pipeline by tenant, pipeline, stage and currency: count, total and weighted value."""
    deals = current_deals(spark, base_dir).filter(F.col("status") == "open")
    return deals.groupBy("tenant", "pipeline_id", "stage_id", fx.norm_upper("currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("open_deals"),
        F.sum("value").alias("total_value"),
        F.sum("weighted_value").alias("weighted_total"),
    )


def won_deals_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Won deals and value per tenant, month of the win and currency."""
    deals = current_deals(spark, base_dir).filter((F.col("status") == "won") & F.col("won_time").isNotNull())
    return deals.groupBy(
        "tenant", F.trunc(F.to_date("won_time"), "month").alias("month"), fx.norm_upper("currency").alias("currency")
    ).agg(F.count(F.lit(1)).alias("won_deals"), F.sum("value").alias("won_value"))


def owner_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deals per owner over the current state: total, open, won and open value."""
    deals = current_deals(spark, base_dir)
    is_open = F.col("status") == "open"
    return deals.groupBy("tenant", F.col("user_id").alias("owner_id")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(is_open).alias("open_deals"),
        F.count_if(F.col("status") == "won").alias("won_deals"),
        F.sum(F.when(is_open, F.col("value"))).alias("open_value"),
    )


def deal_versions(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """One row per distinct deal version: tenant, id, the times it holds from and to, and ``columns`` of its winning row."""
    raw = pulls(spark, base_dir, DEALS).filter(F.col("update_time").isNotNull())
    order = dedup.newest_first("fetched_at", ("page_start", "page_pos"), ("slice", "pull_status"))
    versions = dedup.latest_per_key(raw, ["tenant", "id", "update_time"], order).withColumn(
        "day", F.to_date("update_time"))
    # The next version is looked up in two levels, so no window holds more than one deal's
    # versions of one day: within the day, else the first version of the deal's next day.
    in_day = F.lead("update_time").over(Window.partitionBy("tenant", "id", "day").orderBy("update_time"))
    firsts = versions.groupBy("tenant", "id", "day").agg(F.min("update_time").alias("first"))
    next_day = firsts.withColumn("next_first", F.lead("first").over(Window.partitionBy("tenant", "id").orderBy("day")))
    joined = versions.withColumn("in_day", in_day).join(next_day.drop("first"), ["tenant", "id", "day"])
    return joined.select("tenant", "id", F.col("update_time").alias("valid_from"), F.coalesce("in_day", "next_first").alias("valid_to"), *columns)


def deal_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct deal version with its validity interval (type-2 history)."""
    versions = deal_versions(spark, base_dir, "status", "stage_id", "value")
    return versions.select("tenant", "id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "status", "stage_id", "value")


def date_slices(update_time, as_of: str = AS_OF_DATE):
    """Dormant date-based slice labels of a record (may overlap): HIST up to 2023-12-31, ACTIVE
    from 2024-01-01 to ``as_of``, INACTIVE within the 90 days up to ``as_of``."""
    d = F.to_date(update_time)
    as_of_d = F.lit(as_of).cast("date")
    labels = F.array(
        F.when(d <= F.lit("2023-12-31").cast("date"), F.lit("HIST")),
        F.when(d.between(F.lit("2024-01-01").cast("date"), as_of_d), F.lit("ACTIVE")),
        F.when(d.between(F.date_sub(as_of_d, 90), as_of_d), F.lit("INACTIVE")),
    )
    return F.filter(labels, lambda x: x.isNotNull())


def slice_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current deals assigned to the date-based slices."""
    deals = current(DEALS, pulls(spark, base_dir, DEALS)).select("tenant", "id", "update_time")
    return deals.select("tenant", "id", F.explode(date_slices("update_time")).alias("date_slice"))


def org_deal_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported deal counters of each current organization against the current deals that
    reference it."""
    orgs = current(ORGANIZATIONS, pulls(spark, base_dir, ORGANIZATIONS)).select(
        "tenant", "id", F.col("open_deals_count").alias("reported_open"), F.col("won_deals_count").alias("reported_won")
    )
    deals = current(DEALS, pulls(spark, base_dir, DEALS)).select("tenant", fx.unwrap_ref("org_id").alias("id"), "status")
    actual = deals.filter(F.col("id").isNotNull()).groupBy("tenant", "id").agg(
        F.count_if(F.col("status") == "open").alias("actual_open"),
        F.count_if(F.col("status") == "won").alias("actual_won"),
    )
    joined = orgs.join(actual, ["tenant", "id"], "left").fillna(0, ["actual_open", "actual_won"])
    mismatch = (
        F.col("reported_open").isNull() | F.col("reported_won").isNull()
        | (F.col("reported_open") != F.col("actual_open")) | (F.col("reported_won") != F.col("actual_won"))
    )
    return joined.select(
        "tenant", "id", "reported_open", "actual_open", "reported_won", "actual_won", mismatch.alias("mismatch")
    )


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """References from current deals and persons to organizations or persons that no pull of
    their tenant contains."""
    org_keys = pulls(spark, base_dir, ORGANIZATIONS).select("tenant", F.col("id").alias("ref_id")).distinct()
    person_keys = pulls(spark, base_dir, PERSONS).select("tenant", F.col("id").alias("ref_id")).distinct()
    deals = current(DEALS, pulls(spark, base_dir, DEALS))
    persons = current(PERSONS, pulls(spark, base_dir, PERSONS))

    def refs(df, source, field, kind, keys):
        r = df.select(F.lit(source).alias("source_entity"), "tenant", "id", F.lit(kind).alias("ref_kind"),
                      fx.unwrap_ref(field).alias("ref_id")).filter(F.col("ref_id").isNotNull())
        # Only distinct references meet the key list; the few missing ones then find their rows,
        # salted, as one of them can be named by a large share of all rows.
        missing = r.select("tenant", "ref_id").distinct().join(keys, ["tenant", "ref_id"], "left_anti")
        return salted_join(r, missing, ["tenant", "ref_id"], "left_semi", spread_by=["tenant", "id"])

    return _union([
        refs(deals, "deals", "org_id", "org", org_keys),
        refs(deals, "deals", "person_id", "person", person_keys),
        refs(persons, "persons", "org_id", "org", org_keys),
    ]).select("source_entity", "tenant", "id", "ref_kind", "ref_id")


def _usable(entries):
    return F.filter(entries, lambda x: F.coalesce(F.trim(x["value"]) != F.lit(""), F.lit(False)))


def person_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable e-mail and phone counts and the primary e-mail of each current person."""
    persons = current(PERSONS, pulls(spark, base_dir, PERSONS))
    emails = _usable(F.col("email"))
    primary = F.filter(emails, lambda x: F.coalesce(x["primary"], F.lit(False)))
    pick = F.coalesce(F.try_element_at(primary, F.lit(1)), F.try_element_at(emails, F.lit(1)))
    return persons.select(
        "tenant", "id",
        F.when(F.col("email").isNull(), F.lit(0)).otherwise(F.size(emails)).cast("int").alias("email_count"),
        F.when(F.col("phone").isNull(), F.lit(0)).otherwise(F.size(_usable(F.col("phone")))).cast("int").alias("phone_count"),
        F.lower(F.trim(pick["value"])).alias("primary_email"),
    )


def product_price_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """One price and cost per current product and currency (first element per currency wins)."""
    products = current(PRODUCTS, pulls(spark, base_dir, PRODUCTS)).select("tenant", "id", "prices")
    items = products.select("tenant", "id", F.posexplode("prices").alias("pos", "p")).select(
        "tenant", "id", "pos", fx.norm_upper(F.col("p.currency")).alias("currency"),
        F.col("p.price").alias("price"), F.col("p.cost").alias("cost"),
    ).filter(F.col("currency").isNotNull())
    first = items.groupBy("tenant", "id", "currency").agg(F.min_by(F.struct("price", "cost"), "pos").alias("f"))
    return first.select("tenant", "id", "currency", "f.price", "f.cost")


def approx_distinct_deals_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct deals per tenant and fetch day (1% relative error)."""
    df = pulls(spark, base_dir, DEALS).select("tenant", "fetched_at", "id")
    return df.groupBy("tenant", F.to_date("fetched_at").alias("day")).agg(
        F.approx_count_distinct("id", rsd=0.01).alias("distinct_deals")
    )


def approx_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of open deal value per tenant and currency."""
    deals = current(DEALS, pulls(spark, base_dir, DEALS))
    deals = deals.filter((F.col("status") == "open") & F.col("value").isNotNull())
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], 10000)
    agg = deals.groupBy("tenant", fx.norm_upper("currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select("tenant", "currency", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_top_owners(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Owners of at least ``share`` of all delivered deal rows.

    Counting per owner is a map-side combined aggregate whose output has one row per owner, so
    the counts are exact at no extra cost; the total comes from a scalar subquery.
    """
    owners = pulls(spark, base_dir, DEALS).select(fx.unwrap_ref("user_id").alias("owner_id"))
    owners = owners.filter(F.col("owner_id").isNotNull())
    counts = owners.groupBy("owner_id").agg(F.count(F.lit(1)).alias("rows"))
    total = owners.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("rows") >= F.lit(share) * total)


def deal_audit_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of current deals, decided by a hash of (tenant, id, seed)."""
    deals = current(DEALS, pulls(spark, base_dir, DEALS)).select("tenant", "id", "status", "value")
    buckets = 1_000_000
    h = F.pmod(F.xxhash64("tenant", "id", F.lit(seed)), F.lit(buckets))
    return deals.filter(h < F.lit(int(fraction * buckets)))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_PULL_TABLES = {"deals": "deal_pulls", "organizations": "org_pulls", "persons": "person_pulls", "products": "product_pulls"}


def _current_sql(entity, cols="*") -> str:
    return (
        f"(SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY tenant, id ORDER BY "
        f"{_sql_order(entity, across_slices=True)}) AS rn FROM {entity.table}) WHERE rn = 1)"
    )


DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, tenant, slice, id, count(*) AS rows, count(DISTINCT update_time) AS versions "
    f"FROM {t} GROUP BY tenant, slice, id HAVING count(*) > 1"
    for e, t in _PULL_TABLES.items()
)

OLDEST_VERSION_SQL = (
    "SELECT tenant, slice, id, min(update_time) AS oldest_update, count(*) AS rows FROM deal_pulls GROUP BY ALL"
)

DELETE_OLDEST_VERSIONS_SQL = (
    "SELECT tenant, slice, pull_status, id, update_time, fetched_at, page_start, page_pos FROM ("
    "SELECT *, count(*) OVER (PARTITION BY tenant, slice, id) AS n, "
    "dense_rank() OVER (PARTITION BY tenant, slice, id ORDER BY update_time ASC NULLS LAST) AS r "
    "FROM deal_pulls) WHERE update_time IS NULL OR r > n - 1"
)

CROSS_TENANT_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, id, count(*) FILTER (WHERE tenant = 'US') AS us_rows, "
    f"count(*) FILTER (WHERE tenant = 'CANADA') AS canada_rows FROM {t} GROUP BY id "
    f"HAVING us_rows > 0 AND canada_rows > 0"
    for e, t in _PULL_TABLES.items()
)

QUARANTINE_BAD_DEALS_SQL = (
    "SELECT tenant, slice, pull_status, fetched_at, page_start, page_pos, id, reason FROM (SELECT *, CASE "
    "WHEN update_time IS NULL THEN 'null_update_time' WHEN "
    + " OR ".join(f"({c} IS NOT NULL AND {_sql_unwrap(c)} IS NULL)" for c in DEALS.unwrap)
    + " THEN 'bad_reference' WHEN status IS NULL OR status NOT IN ('open', 'won', 'lost', 'deleted') THEN 'bad_status' "
    "WHEN value < 0 THEN 'negative_value' END AS reason FROM deal_pulls) WHERE reason IS NOT NULL"
)


def _shape_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({x}), '^-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN 'number' "
        f"WHEN json_valid({x}) AND json_type({x}) = 'OBJECT' AND json_exists({x}, '$.value') THEN 'object_with_value' "
        f"WHEN json_valid({x}) AND json_type({x}) = 'OBJECT' THEN 'object_without_value' "
        f"WHEN json_valid({x}) AND json_type({x}) = 'ARRAY' THEN 'list' ELSE 'other' END"
    )


UNWRAP_ANOMALIES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f}' AS field, {_shape_sql(f)} AS shape, count(*) AS rows "
    f"FROM {t} WHERE {f} IS NOT NULL GROUP BY ALL"
    for t, fs in REFERENCE_FIELDS.items() for f in fs
)

STALE_DELIVERIES_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, tenant, count(*) FILTER (WHERE EXISTS (SELECT 1 FROM {t} o WHERE o.tenant = p.tenant "
    f"AND o.slice = p.slice AND o.id = p.id AND o.fetched_at < p.fetched_at AND o.update_time > p.update_time)) "
    f"AS stale_rows, count(*) AS total_rows FROM {t} p GROUP BY tenant"
    for e, t in _PULL_TABLES.items()
)

DAILY_CHANGE_VOLUME_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, tenant, CAST(update_time AS DATE) AS day, count(*) AS changes FROM "
    f"(SELECT DISTINCT tenant, id, update_time FROM {t} WHERE update_time IS NOT NULL) GROUP BY ALL"
    for e, t in _PULL_TABLES.items()
)

_CURRENT_DEALS_SQL = _current_sql(
    DEALS, "tenant, id, status, value, weighted_value, pipeline_id, stage_id, currency, won_time, update_time, "
    + _sql_unwrap("user_id") + " AS owner_id, " + _sql_unwrap("org_id") + " AS org_ref, "
    + _sql_unwrap("person_id") + " AS person_ref"
)

DEAL_FUNNEL_VALUE_SQL = (
    "SELECT tenant, pipeline_id, stage_id, upper(trim(currency)) AS currency, count(*) AS open_deals, "
    f"sum(value) AS total_value, sum(weighted_value) AS weighted_total FROM {_CURRENT_DEALS_SQL} "
    "WHERE status = 'open' GROUP BY ALL"
)

WON_DEALS_MONTHLY_SQL = (
    "SELECT tenant, CAST(date_trunc('month', won_time) AS DATE) AS month, upper(trim(currency)) AS currency, "
    f"count(*) AS won_deals, sum(value) AS won_value FROM {_CURRENT_DEALS_SQL} "
    "WHERE status = 'won' AND won_time IS NOT NULL GROUP BY ALL"
)

OWNER_WORKLOAD_SQL = (
    "SELECT tenant, owner_id, count(*) AS deals, count(*) FILTER (WHERE status = 'open') AS open_deals, "
    "count(*) FILTER (WHERE status = 'won') AS won_deals, sum(value) FILTER (WHERE status = 'open') AS open_value "
    f"FROM {_CURRENT_DEALS_SQL} GROUP BY ALL"
)

DEAL_VERSION_HISTORY_SQL = (
    "SELECT tenant, id, update_time AS valid_from, lead(update_time) OVER w AS valid_to, "
    "lead(update_time) OVER w IS NULL AS is_current, status, stage_id, value FROM ("
    "SELECT *, row_number() OVER (PARTITION BY tenant, id, update_time ORDER BY fetched_at DESC, page_start DESC, "
    "page_pos DESC, slice ASC, pull_status ASC) AS rn FROM deal_pulls WHERE update_time IS NOT NULL) "
    "WHERE rn = 1 WINDOW w AS (PARTITION BY tenant, id ORDER BY update_time)"
)

SLICE_BY_DATE_SQL = (
    "SELECT tenant, id, 'HIST' AS date_slice FROM {c} WHERE CAST(update_time AS DATE) <= DATE '2023-12-31' "
    "UNION ALL SELECT tenant, id, 'ACTIVE' FROM {c} WHERE CAST(update_time AS DATE) BETWEEN DATE '2024-01-01' "
    "AND DATE '{a}' UNION ALL SELECT tenant, id, 'INACTIVE' FROM {c} WHERE CAST(update_time AS DATE) BETWEEN "
    "DATE '{a}' - INTERVAL 90 DAY AND DATE '{a}'"
).format(c=_CURRENT_DEALS_SQL, a=AS_OF_DATE)

ORG_DEAL_RECONCILIATION_SQL = (
    "SELECT tenant, id, reported_open, actual_open, reported_won, actual_won, "
    "(reported_open IS NULL OR reported_won IS NULL OR reported_open <> actual_open OR reported_won <> actual_won) AS mismatch "
    "FROM (SELECT o.tenant, o.id, o.open_deals_count AS reported_open, "
    "coalesce((SELECT count(*) FROM {d} d WHERE d.tenant = o.tenant AND d.org_ref = o.id AND d.status = 'open'), 0) AS actual_open, "
    "o.won_deals_count AS reported_won, "
    "coalesce((SELECT count(*) FROM {d} d WHERE d.tenant = o.tenant AND d.org_ref = o.id AND d.status = 'won'), 0) AS actual_won "
    "FROM {o} o)"
).format(d=_CURRENT_DEALS_SQL, o=_current_sql(ORGANIZATIONS))

_CURRENT_PERSONS_SQL = _current_sql(PERSONS, "tenant, id, email, phone, " + _sql_unwrap("org_id") + " AS org_ref")

ORPHAN_REFERENCES_SQL = (
    "SELECT 'deals' AS source_entity, tenant, id, 'org' AS ref_kind, org_ref AS ref_id FROM {d} d WHERE org_ref IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM org_pulls o WHERE o.tenant = d.tenant AND o.id = d.org_ref) "
    "UNION ALL SELECT 'deals', tenant, id, 'person', person_ref FROM {d} d WHERE person_ref IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM person_pulls p WHERE p.tenant = d.tenant AND p.id = d.person_ref) "
    "UNION ALL SELECT 'persons', tenant, id, 'org', org_ref FROM {p} p WHERE org_ref IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM org_pulls o WHERE o.tenant = p.tenant AND o.id = p.org_ref)"
).format(d=_CURRENT_DEALS_SQL, p=_CURRENT_PERSONS_SQL)

PERSON_CONTACTS_SQL = (
    "SELECT tenant, id, CAST(coalesce(len(list_filter(email, lambda x: trim(x.value) <> '')), 0) AS INTEGER) AS email_count, "
    "CAST(coalesce(len(list_filter(phone, lambda x: trim(x.value) <> '')), 0) AS INTEGER) AS phone_count, "
    "lower(trim(coalesce(list_filter(email, lambda x: coalesce(x.primary, false) AND trim(x.value) <> '')[1].value, "
    f"list_filter(email, lambda x: trim(x.value) <> '')[1].value))) AS primary_email FROM {_CURRENT_PERSONS_SQL}"
)

PRODUCT_PRICE_MATRIX_SQL = (
    "SELECT tenant, id, currency, price, cost FROM (SELECT tenant, id, upper(trim(p.currency)) AS currency, p.price, p.cost, "
    "row_number() OVER (PARTITION BY tenant, id, upper(trim(p.currency)) ORDER BY pos) AS rn FROM "
    "(SELECT tenant, id, unnest(prices) AS p, generate_subscripts(prices, 1) AS pos FROM "
    f"{_current_sql(PRODUCTS)}) WHERE p.currency IS NOT NULL) WHERE rn = 1"
)
