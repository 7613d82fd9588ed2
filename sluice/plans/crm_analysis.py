"""Questions about customers and business over the CRM's history: what was open when, what is likely
to come in, who was forgotten, who is the same person, and whether the API's fields have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice import functions as fx
from sluice.operators.graph import connected_components
from sluice.operators.joins import salted_join
from sluice.plans.crm import _sql_unwrap, current, pulls
from sluice.plans.crm_reports import DEAL_VERSION_HISTORY_SQL, _current_sql, deal_versions
from sluice.schemas import DEALS, ORGANIZATIONS, PERSONS
from sluice.sources.tables import read_table

FIRST_DAY, LAST_DAY = "2024-01-01", "2024-06-30"
#: Customers count as neglected without a contact from this day on, 90 days before the reports' date.
LAST_CONTACT_DUE = "2024-04-02"

#: Kind of JSON value by the type that Spark reports for it.
_SHAPES = {"BOOLEAN": "boolean", "STRING": "text", "ARRAY": "list", "OBJECT": "object"}


def manifest_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field that the API sends in deal records or that the manifest lists, with how often it
    came, how often it was filled, and the kinds of its values.

    All recorded responses count, each request once. The snapshot job keeps manifest fields only, so
    this shows what it drops without a word: fields that are new, have gone, or changed their type.
    """
    pages = read_table(spark, base_dir, "api_pages").groupBy("scan_id", "start").agg(F.first("body").alias("body"))
    records = pages.select(F.explode(F.from_json("body", "data array<string>")["data"]).alias("record")).select(
        F.try_parse_json("record").alias("record")).filter("record is not null")
    sent = records.lateralJoin(spark.tvf.variant_explode(F.col("record").outer())).select(F.col("key").alias("member"), "value")
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    filled = ~F.is_variant_null("value")
    names = F.create_map(*[F.lit(x) for pair in _SHAPES.items() for x in pair])
    shape = F.when(filled, F.coalesce(F.try_element_at(names, kind), F.lit("number")))
    found = sent.groupBy("member").agg(F.count(F.lit(1)).alias("records"), F.count_if(filled).alias("filled"), F.collect_set(shape).alias("shapes"))
    manifest = spark.createDataFrame([(c,) for c in DEALS.columns], "member string").withColumn("in_manifest", F.lit(True))
    return found.join(manifest, "member", "full").select(
        "member", F.coalesce("in_manifest", F.lit(False)).alias("in_manifest"), F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("filled", F.lit(0)).alias("filled"), F.coalesce(F.sort_array("shapes"), F.array().cast("array<string>")).alias("shapes"))


def open_deal_value_daily(spark: SparkSession, base_dir: str, first: str = FIRST_DAY, last: str = LAST_DAY) -> DataFrame:
    """Number and value of the deals that were open at the end of each day, per tenant and currency.

    A version that is open from one day to another adds its value on the first and takes it away on
    the second. Summing these changes day by day gives every day's state without a row per deal and day.
    """
    versions = deal_versions(spark, base_dir, "status", "value", "currency").filter("status = 'open'")
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    opened, closed = F.greatest(F.to_date("valid_from"), start), F.to_date("valid_to")
    lasting = versions.select("tenant", fx.norm_upper("currency").alias("currency"), "value", opened.alias("opened"), closed.alias("closed")).filter(
        (F.col("opened") <= end) & (F.col("closed").isNull() | (F.col("closed") > F.col("opened"))))
    steps = F.array(F.struct(F.col("opened").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("closed").alias("day"), F.lit(-1).alias("sign")))
    changes = lasting.select("tenant", "currency", "value", F.explode(steps).alias("step")).filter(F.col("step.day") <= end)
    daily = changes.groupBy("tenant", "currency", F.col("step.day").alias("day")).agg(
        F.sum("step.sign").alias("deals"), F.sum(F.when(F.col("value").isNotNull(), F.col("step.sign"))).alias("valued"),
        F.sum(F.col("value").cast("decimal(28,4)") * F.col("step.sign").cast("decimal(1,0)")).alias("change"))
    # One row per day and group from here on; a group's rows are the report's days at most.
    so_far = Window.partitionBy("tenant", "currency").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(so_far), 1), end)
    state = daily.select("tenant", "currency", "day", until.alias("until"), *[F.sum(c).over(so_far).alias(c) for c in ("deals", "valued", "change")])
    return state.filter("deals > 0").withColumn("day", F.explode(F.sequence("day", "until"))).select(
        "day", "tenant", "currency", F.col("deals").alias("open_deals"),
        F.when(F.col("valued") > 0, F.col("change").cast("decimal(28,4)")).alias("total_value"))


def neglected_accounts(spark: SparkSession, base_dir: str, due: str = LAST_CONTACT_DUE) -> DataFrame:
    """Organizations with open deals where nobody was in touch since ``due``, neither with the
    organization nor over its people or deals. The latest contact is null if there never was one."""
    orgs = current(ORGANIZATIONS, pulls(spark, base_dir, ORGANIZATIONS)).select("tenant", "id", "name", "last_activity_date")
    persons, deals = current(PERSONS, pulls(spark, base_dir, PERSONS)), current(DEALS, pulls(spark, base_dir, DEALS))
    touches = persons.select("tenant", fx.unwrap_ref("org_id").alias("id"), "last_activity_date", F.lit(0).alias("open")).unionByName(
        deals.select("tenant", fx.unwrap_ref("org_id").alias("id"), "last_activity_date", F.when(F.col("status") == "open", 1).otherwise(0).alias("open")))
    related = touches.filter("id is not null").groupBy("tenant", "id").agg(F.sum("open").alias("open_deals"), F.max("last_activity_date").alias("touch"))
    last_touch = F.greatest("last_activity_date", "touch")
    return orgs.join(related.filter("open_deals > 0"), ["tenant", "id"]).select("tenant", "id", "name", "open_deals", last_touch.alias("last_touch")).filter(
        F.col("last_touch").isNull() | (F.col("last_touch") < F.lit(due).cast("date")))


def revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected revenue of the open deals per tenant, closing month and currency.

    Each deal counts with the share of decided deals that were won among those that were ever in its
    present stage. Deals in a stage that no decided deal has been in are counted, but add no revenue.
    """
    fields = ("status", "pipeline_id", "stage_id", "value", "currency", "expected_close_date")
    versions = deal_versions(spark, base_dir, *fields)
    stage = F.struct("pipeline_id", "stage_id")
    deals = versions.groupBy("tenant", "id").agg(F.max_by(F.struct(*fields), "valid_from").alias("now"), F.collect_set(stage).alias("stages"))
    decided = deals.filter("now.status in ('won', 'lost')").select("tenant", F.explode("stages").alias("stage"), (F.col("now.status") == "won").alias("won"))
    rates = decided.groupBy("tenant", "stage").agg((F.count_if("won") / F.count(F.lit(1))).alias("rate"))
    open_deals = deals.filter("now.status = 'open'").select("tenant", "now.*").withColumn("stage", stage)
    # Stage ids may be null, and null is a stage like any other; structs of nulls are equal to each other.
    rated = open_deals.join(rates, ["tenant", "stage"], "left")
    month = F.trunc("expected_close_date", "month").alias("month")
    return rated.groupBy("tenant", month, fx.norm_upper("currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("open_deals"), F.count_if(F.col("rate").isNull()).alias("unrated_deals"),
        F.sum(F.col("value").cast("decimal(28,4)")).cast("decimal(28,4)").alias("total_value"),
        F.sum(F.col("value").cast("double") * F.col("rate")).alias("expected_value"))


def unify_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The contact that each current person belongs to: people who share an e-mail address are one,
    within and across tenants, also over a chain of others. Its id is the least one among its members."""
    persons = current(PERSONS, pulls(spark, base_dir, PERSONS)).select(F.struct("id", "tenant").alias("person"), "email").checkpoint(eager=True)
    addresses = persons.select("person", F.explode(F.array_distinct(F.transform("email", lambda e: F.lower(F.trim(e["value"]))))).alias("address")).filter(
        "address != ''")
    # An address links all its people to the first of them, so a shared mailbox costs a link per person.
    first = addresses.groupBy("address").agg(F.min("person").alias("first"), F.count(F.lit(1)).alias("people")).filter("people > 1")
    links = salted_join(addresses, first, ["address"], "inner", "person").select(F.col("person").alias("a"), F.col("first").alias("b"))
    contacts = connected_components(links).select(F.col("id").alias("person"), "component")
    labelled = persons.select("person").join(contacts, "person", "left").withColumn("contact", F.coalesce("component", "person"))
    members = labelled.groupBy("contact").agg(F.count(F.lit(1)).alias("members"))
    return salted_join(labelled, members, ["contact"], "inner", "person").select(
        "person.tenant", "person.id", F.col("contact.tenant").alias("contact_tenant"), F.col("contact.id").alias("contact_id"), "members")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each query returns, over views named like the source tables.

_RECORDS_SQL = (
    "SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS r FROM (SELECT scan_id, start, any_value(body) AS body FROM api_pages GROUP BY ALL)"
)
_MEMBER_SQL = "json_extract(r, '/' || replace(replace(m, '~', '~0'), '/', '~1'))"
MANIFEST_DRIFT_SQL = (
    f"WITH sent AS (SELECT m AS member, json_type({_MEMBER_SQL}) AS t FROM (SELECT r, unnest(json_keys(r)) AS m FROM ({_RECORDS_SQL}))), "
    "found AS (SELECT member, count(*) AS records, count(*) FILTER (t <> 'NULL') AS filled, list_sort(list_distinct(list(CASE WHEN t = 'BOOLEAN' THEN "
    "'boolean' WHEN t = 'VARCHAR' THEN 'text' WHEN t = 'ARRAY' THEN 'list' WHEN t = 'OBJECT' THEN 'object' ELSE 'number' END) FILTER (t <> 'NULL'))) AS shapes "
    f"FROM sent GROUP BY member), manifest AS (SELECT unnest([{', '.join(repr(c) for c in DEALS.columns)}]) AS member) "
    "SELECT coalesce(f.member, m.member) AS member, m.member IS NOT NULL AS in_manifest, coalesce(records, 0) AS records, coalesce(filled, 0) AS filled, "
    "coalesce(shapes, []) AS shapes FROM found f FULL JOIN manifest m ON f.member = m.member"
)

_VERSIONS_SQL = DEAL_VERSION_HISTORY_SQL.replace(
    "status, stage_id, value FROM", "status, stage_id, value, currency, pipeline_id, expected_close_date FROM")

OPEN_DEAL_VALUE_DAILY_SQL = (
    f"SELECT CAST(d AS DATE) AS day, tenant, upper(trim(currency)) AS currency, count(*) AS open_deals, CAST(sum(value) AS DECIMAL(28,4)) AS total_value "
    f"FROM range(DATE '{FIRST_DAY}', DATE '{LAST_DAY}' + 1, INTERVAL 1 DAY) days(d) JOIN ({_VERSIONS_SQL}) ON valid_from < d + INTERVAL 1 DAY "
    "AND (valid_to IS NULL OR valid_to >= d + INTERVAL 1 DAY) WHERE status = 'open' GROUP BY ALL"
)

_DEALS_SQL = _current_sql(DEALS, f"tenant, id, status, last_activity_date, {_sql_unwrap('org_id')} AS org")
_PERSONS_SQL = _current_sql(PERSONS, f"tenant, id, email, last_activity_date, {_sql_unwrap('org_id')} AS org")
NEGLECTED_ACCOUNTS_SQL = (
    "SELECT tenant, id, name, open_deals, last_touch FROM (SELECT o.tenant, o.id, o.name, "
    f"(SELECT count(*) FROM {_DEALS_SQL} d WHERE d.tenant = o.tenant AND d.org = o.id AND d.status = 'open') AS open_deals, greatest(o.last_activity_date, "
    f"(SELECT max(last_activity_date) FROM {_DEALS_SQL} d WHERE d.tenant = o.tenant AND d.org = o.id), "
    f"(SELECT max(last_activity_date) FROM {_PERSONS_SQL} p WHERE p.tenant = o.tenant AND p.org = o.id)) AS last_touch "
    f"FROM {_current_sql(ORGANIZATIONS)} o) WHERE open_deals > 0 AND (last_touch IS NULL OR last_touch < DATE '{LAST_CONTACT_DUE}')"
)

REVENUE_FORECAST_SQL = (
    f"WITH v AS ({_VERSIONS_SQL}), now AS (SELECT * FROM v WHERE is_current), seen AS (SELECT DISTINCT v.tenant, v.id, v.pipeline_id, v.stage_id, n.status "
    "FROM v JOIN now n ON n.tenant = v.tenant AND n.id = v.id WHERE n.status IN ('won', 'lost')), rates AS (SELECT tenant, pipeline_id, stage_id, "
    "CAST(count(*) FILTER (status = 'won') AS DOUBLE) / count(*) AS rate FROM seen GROUP BY ALL) "
    "SELECT n.tenant, CAST(date_trunc('month', expected_close_date) AS DATE) AS month, upper(trim(currency)) AS currency, count(*) AS open_deals, "
    "count(*) FILTER (rate IS NULL) AS unrated_deals, CAST(sum(value) AS DECIMAL(28,4)) AS total_value, sum(CAST(value AS DOUBLE) * rate) AS expected_value "
    "FROM now n LEFT JOIN rates r ON r.tenant = n.tenant AND r.pipeline_id IS NOT DISTINCT FROM n.pipeline_id AND r.stage_id IS NOT DISTINCT FROM n.stage_id "
    "WHERE status = 'open' GROUP BY ALL"
)

UNIFY_CONTACTS_SQL = (
    f"WITH RECURSIVE p AS (SELECT tenant, id, email FROM {_PERSONS_SQL}), a AS (SELECT DISTINCT tenant, id, lower(trim(e.value)) AS address FROM "
    "(SELECT tenant, id, unnest(email) AS e FROM p) WHERE trim(e.value) <> ''), "
    "links AS (SELECT DISTINCT x.id AS i, x.tenant AS t, y.id AS j, y.tenant AS u FROM a x JOIN a y ON x.address = y.address), "
    "reach AS (SELECT id AS i, tenant AS t, id AS j, tenant AS u FROM p UNION SELECT r.i, r.t, l.j, l.u FROM reach r JOIN links l ON l.i = r.j AND l.t = r.u) "
    "SELECT t AS tenant, i AS id, min((j, u))[2] AS contact_tenant, min((j, u))[1] AS contact_id, count(*) AS members FROM reach GROUP BY t, i"
)
