"""Declared schemas: CRM column manifests, pull envelopes, ERP extracts, configuration and ledger tables.

Every reader in the library uses these; nothing is inferred. A manifest is the ordered list of
(column, Spark SQL type) pairs a snapshot table holds after its transform.
"""

from __future__ import annotations

# Envelope every CRM pull row carries ahead of the record fields.
PULL_ENVELOPE = [
    ("tenant", "string"),
    ("slice", "string"),
    ("fetched_at", "timestamp_ntz"),
    ("page_start", "bigint"),
    ("page_pos", "int"),
]

# Deal manifest: the 57 columns of a deal snapshot, in manifest order.
DEAL_MANIFEST = [
    ("id", "bigint"), ("label", "string"), ("title", "string"), ("value", "decimal(18,4)"),
    ("active", "boolean"), ("org_id", "bigint"), ("status", "string"), ("deleted", "boolean"),
    ("user_id", "bigint"), ("add_time", "timestamp_ntz"), ("cc_email", "string"), ("currency", "string"),
    ("org_name", "string"), ("stage_id", "bigint"), ("won_time", "timestamp_ntz"),
    ("lost_time", "timestamp_ntz"), ("person_id", "bigint"), ("close_time", "timestamp_ntz"),
    ("org_hidden", "boolean"), ("owner_name", "string"), ("visible_to", "bigint"),
    ("files_count", "bigint"), ("lost_reason", "string"), ("notes_count", "bigint"),
    ("person_name", "string"), ("pipeline_id", "bigint"), ("probability", "decimal(18,4)"),
    ("rotten_time", "timestamp_ntz"), ("update_time", "timestamp_ntz"), ("person_hidden", "boolean"),
    ("first_won_time", "timestamp_ntz"), ("products_count", "bigint"), ("stage_order_nr", "bigint"),
    ("weighted_value", "decimal(18,4)"), ("creator_user_id", "bigint"), ("followers_count", "bigint"),
    ("formatted_value", "string"), ("activities_count", "bigint"), ("last_activity_id", "bigint"),
    ("next_activity_id", "bigint"), ("stage_change_time", "timestamp_ntz"),
    ("last_activity_date", "date"), ("next_activity_date", "date"), ("next_activity_note", "string"),
    ("next_activity_time", "string"), ("next_activity_type", "string"),
    ("participants_count", "bigint"), ("expected_close_date", "date"),
    ("email_messages_count", "bigint"), ("done_activities_count", "bigint"),
    ("next_activity_subject", "string"), ("next_activity_duration", "string"),
    ("last_incoming_mail_time", "timestamp_ntz"), ("last_outgoing_mail_time", "timestamp_ntz"),
    ("undone_activities_count", "bigint"), ("weighted_value_currency", "string"),
    ("formatted_weighted_value", "string"),
]

# Organization manifest: the 48 columns of an organization snapshot, in manifest order.
ORGANIZATION_MANIFEST = [
    ("id", "bigint"), ("name", "string"), ("label", "string"), ("address", "string"),
    ("add_time", "timestamp_ntz"), ("cc_email", "string"), ("owner_id", "string"),
    ("company_id", "bigint"), ("first_char", "string"), ("owner_name", "string"),
    ("picture_id", "string"), ("visible_to", "bigint"), ("active_flag", "boolean"),
    ("category_id", "bigint"), ("delete_time", "timestamp_ntz"), ("files_count", "bigint"),
    ("notes_count", "bigint"), ("update_time", "timestamp_ntz"), ("country_code", "string"),
    ("people_count", "bigint"), ("address_route", "string"), ("address_country", "string"),
    ("followers_count", "bigint"), ("won_deals_count", "bigint"), ("activities_count", "bigint"),
    ("address_locality", "string"), ("last_activity_id", "bigint"), ("lost_deals_count", "bigint"),
    ("next_activity_id", "bigint"), ("open_deals_count", "bigint"), ("address_subpremise", "string"),
    ("closed_deals_count", "bigint"), ("last_activity_date", "date"), ("next_activity_date", "date"),
    ("next_activity_time", "string"), ("address_postal_code", "string"),
    ("address_sublocality", "string"), ("email_messages_count", "bigint"),
    ("address_street_number", "string"), ("done_activities_count", "bigint"),
    ("related_won_deals_count", "bigint"), ("undone_activities_count", "bigint"),
    ("related_lost_deals_count", "bigint"), ("related_open_deals_count", "bigint"),
    ("address_formatted_address", "string"), ("address_admin_area_level_1", "string"),
    ("address_admin_area_level_2", "string"), ("related_closed_deals_count", "bigint"),
]

CONTACT_LIST = "array<struct<label:string,value:string,primary:boolean>>"
PICTURE = "struct<item_type:string,file_size:bigint,active_flag:boolean>"

# Person manifest: the 45 columns of a person snapshot, in manifest order.
PERSON_MANIFEST = [
    ("id", "bigint"), ("name", "string"), ("email", CONTACT_LIST), ("label", "string"),
    ("phone", CONTACT_LIST), ("org_id", "bigint"), ("add_time", "timestamp_ntz"),
    ("cc_email", "string"), ("org_name", "string"), ("owner_id", "bigint"), ("last_name", "string"),
    ("company_id", "bigint"), ("first_char", "string"), ("first_name", "string"),
    ("owner_name", "string"), ("picture_id", PICTURE), ("visible_to", "bigint"),
    ("active_flag", "boolean"), ("delete_time", "timestamp_ntz"), ("files_count", "bigint"),
    ("notes_count", "bigint"), ("update_time", "timestamp_ntz"), ("followers_count", "bigint"),
    ("picture_128_url", "string"), ("won_deals_count", "bigint"), ("activities_count", "bigint"),
    ("last_activity_id", "bigint"), ("lost_deals_count", "bigint"), ("next_activity_id", "bigint"),
    ("open_deals_count", "bigint"), ("closed_deals_count", "bigint"), ("last_activity_date", "date"),
    ("next_activity_date", "date"), ("next_activity_time", "string"),
    ("email_messages_count", "bigint"), ("done_activities_count", "bigint"),
    ("last_incoming_mail_time", "timestamp_ntz"), ("last_outgoing_mail_time", "timestamp_ntz"),
    ("related_won_deals_count", "bigint"), ("undone_activities_count", "bigint"),
    ("related_lost_deals_count", "bigint"), ("related_open_deals_count", "bigint"),
    ("related_closed_deals_count", "bigint"), ("participant_open_deals_count", "bigint"),
    ("participant_closed_deals_count", "bigint"),
]

PRICE_LIST = (
    "array<struct<id:bigint,product_id:bigint,price:decimal(18,4),currency:string,"
    "cost:decimal(18,4),overhead_cost:decimal(18,4)>>"
)

# Product manifest: the 17 columns of a product snapshot, in manifest order.
PRODUCT_MANIFEST = [
    ("id", "bigint"), ("tax", "decimal(18,4)"), ("code", "string"), ("name", "string"),
    ("unit", "string"), ("prices", "string"), ("add_time", "timestamp_ntz"), ("category", "bigint"),
    ("owner_id", "bigint"), ("first_char", "string"), ("owner_name", "string"),
    ("selectable", "boolean"), ("visible_to", "bigint"), ("active_flag", "boolean"),
    ("description", "string"), ("files_count", "bigint"), ("update_time", "timestamp_ntz"),
]


class Entity:
    """What differs between the CRM snapshot jobs: manifest, raw field types and per-field transforms."""

    def __init__(self, name, label, table, manifest, unwrap=(), encode=(), raw_types=None, status_pulls=False):
        self.name = name            # lower-case entity name used by the feed switches
        self.label = label          # capitalised name used in run reports
        self.table = table          # pull table name
        self.manifest = manifest
        self.unwrap = tuple(unwrap)  # reference fields turned into bigint ids
        self.encode = tuple(encode)  # fields turned into JSON text
        self.raw_types = dict(raw_types or {})
        self.status_pulls = status_pulls  # deals come as two pulls told apart by pull_status

    @property
    def columns(self):
        return [c for c, _ in self.manifest]

    def pull_schema(self) -> str:
        envelope = list(PULL_ENVELOPE)
        if self.status_pulls:
            envelope.append(("pull_status", "string"))
        fields = envelope + [(c, self.raw_types.get(c, t)) for c, t in self.manifest]
        return ", ".join(f"`{c}` {t}" for c, t in fields)


DEALS = Entity(
    "deals", "Deals", "deal_pulls", DEAL_MANIFEST,
    unwrap=("creator_user_id", "user_id", "person_id", "org_id"),
    raw_types={c: "string" for c in ("creator_user_id", "user_id", "person_id", "org_id")},
    status_pulls=True,
)
ORGANIZATIONS = Entity(
    "organizations", "Organizations", "org_pulls", ORGANIZATION_MANIFEST,
    encode=("owner_id",),
)
PERSONS = Entity(
    "persons", "Persons", "person_pulls", PERSON_MANIFEST,
    unwrap=("org_id", "owner_id"), encode=("next_activity_time",),
    raw_types={"org_id": "string", "owner_id": "string"},
)
PRODUCTS = Entity(
    "products", "Products", "product_pulls", PRODUCT_MANIFEST,
    unwrap=("owner_id",), encode=("prices",),
    raw_types={"owner_id": "string", "prices": PRICE_LIST},
)
ENTITIES = {e.name: e for e in (DEALS, ORGANIZATIONS, PERSONS, PRODUCTS)}

# Aging period line extract: 32 columns as landed; the two dates are text until staged.
AGING_LINE_COLUMNS = [
    ("aging_period_line_id", "bigint"), ("last_updated_by", "string"), ("last_update_date", "string"),
    ("created_by", "string"), ("creation_date", "string"), ("aging_period_id", "bigint"),
    ("period_sequence_num", "bigint"), ("days_start", "bigint"), ("days_to", "bigint"),
    ("type", "string"), ("report_heading1", "string"), ("report_heading2", "string"),
    ("report_heading3", "string"), ("attribute_category", "string"),
] + [(f"attribute{i}", "string") for i in range(1, 16)] + [
    ("last_update_login", "string"), ("object_version_number", "bigint"), ("seed_data_source", "string"),
]
AGING_LINE_NAMES = [c for c, _ in AGING_LINE_COLUMNS]
AGING_LINE_DATES = ("last_update_date", "creation_date")
AGING_LINES_LANDED = [("file_name", "string"), ("landed_at", "timestamp_ntz")] + AGING_LINE_COLUMNS

# Account code combination extract: 129 columns. Numbered families are built from their ranges.
CODE_COMBO_COLUMNS = (
    [("code_combination_id", "bigint"), ("last_update_date", "timestamp_ntz"),
     ("last_updated_by", "string"), ("chart_of_accounts_id", "bigint"),
     ("detail_posting_allowed_flag", "string"), ("detail_budgeting_allowed_flag", "string"),
     ("account_type", "string"), ("enabled_flag", "string"), ("summary_flag", "string")]
    + [(f"segment{i}", "string") for i in range(1, 31)]
    + [("description", "string"), ("template_id", "bigint"), ("allocation_create_flag", "string"),
       ("start_date_active", "timestamp_ntz"), ("end_date_active", "timestamp_ntz")]
    + [(f"attribute{i}", "string") for i in range(1, 11)]
    + [(f"attribute_date{i}", "timestamp_ntz") for i in range(1, 6)]
    + [(f"attribute_number{i}", "decimal(38,10)") for i in range(1, 6)]
    + [("attribute_category", "string")]
    + [(f"segment_attribute{i}", "string") for i in range(1, 43)]
    + [("jgzz_recon_flag", "string"), ("jgzz_recon_context", "string")]
    + [(f"reference{i}", "string") for i in range(1, 6)]
    + [("preserve_flag", "string"), ("refresh_flag", "string"), ("igi_balanced_budget_flag", "string"),
       ("company_cost_center_org_id", "bigint"), ("revaluation_id", "bigint"),
       ("ledger_segment", "string"), ("ledger_type_code", "string"),
       ("alternate_code_combination_id", "bigint"), ("financial_category", "string"),
       ("object_version_number", "bigint"), ("creation_date", "timestamp_ntz"),
       ("created_by", "string"), ("last_update_login", "string"),
       ("disabled_by_feature_code", "string"), ("cvc_end_date", "timestamp_ntz")]
)

ETL_PARAMS = [("track", "string"), ("parameter_name", "string"), ("value", "string")]
JOB_CONFIG = [
    ("job_name", "string"), ("depth", "int"), ("batch_name", "string"), ("tbl_max_records", "bigint"),
    ("tgt_table", "string"), ("stg_table", "string"), ("merge_condition", "string"),
]
FEED_SWITCHES = [
    ("seq", "int"), ("disabled", "int"), ("entity", "string"), ("tenant_code", "int"),
    ("reserved_3", "string"), ("reserved_4", "string"), ("us_value", "string"), ("canada_value", "string"),
]
BATCH_EVENTS = [
    ("batch_id", "bigint"), ("batch_name", "string"), ("batch_load_type", "string"),
    ("batch_status", "string"), ("event_time", "timestamp_ntz"), ("batch_start_date", "timestamp_ntz"),
    ("batch_end_date", "timestamp_ntz"), ("src_extr_start_date", "timestamp_ntz"),
    ("src_extr_end_date", "timestamp_ntz"), ("prune_days", "int"), ("source_app_id", "bigint"),
]
JOB_EVENTS = [
    ("job_id", "bigint"), ("batch_id", "bigint"), ("batch_name", "string"), ("job_name", "string"),
    ("job_source", "string"), ("job_target", "string"), ("job_type", "string"), ("task_id", "string"),
    ("try_number", "int"), ("job_status", "string"), ("event_time", "timestamp_ntz"),
]
LOG_LINES = [("log_path", "string"), ("modified_at", "timestamp_ntz"), ("line_no", "int"), ("line", "string")]


def ddl(columns) -> str:
    """Spark DDL text for a list of (name, type) pairs."""
    return ", ".join(f"`{c}` {t}" for c, t in columns)


#: One recorded response of the CRM's REST API per request.
API_PAGES = [
    ("scan_id", "bigint"), ("start", "bigint"), ("tenant", "string"), ("slice", "string"), ("pull_status", "string"),
    ("fetched_at", "timestamp_ntz"), ("body", "string"),
]

TABLE_SCHEMAS = {
    "api_pages": ddl(API_PAGES),
    "deal_pulls": DEALS.pull_schema(),
    "org_pulls": ORGANIZATIONS.pull_schema(),
    "person_pulls": PERSONS.pull_schema(),
    "product_pulls": PRODUCTS.pull_schema(),
    "aging_lines_landed": ddl(AGING_LINES_LANDED),
    "code_combos": ddl(CODE_COMBO_COLUMNS),
    "etl_params": ddl(ETL_PARAMS),
    "job_config": ddl(JOB_CONFIG),
    "feed_switches": ddl(FEED_SWITCHES),
    "batch_events": ddl(BATCH_EVENTS),
    "job_events": ddl(JOB_EVENTS),
    "log_lines": ddl(LOG_LINES),
}
