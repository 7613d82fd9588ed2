"""Every query with reference SQL returns exactly what the SQL states, on the small tables and on
the table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import assert_same
from tables import data_dir, duck
from sluice.plans import config, crm, crm_analysis, crm_reports, erp, ledger, staging, transforms

JSON_COLS = {"prices", "owner_id"}

CASES = [
    (crm.sync_deals, crm.SYNC_DEALS_SQL),
    (crm.sync_organizations, crm.SYNC_ORGANIZATIONS_SQL),
    (crm.sync_persons, crm.SYNC_PERSONS_SQL),
    (crm.sync_products, crm.SYNC_PRODUCTS_SQL),
    (crm.split_product_history, crm.SPLIT_PRODUCT_HISTORY_SQL),
    (crm.feed_summary, crm.FEED_SUMMARY_SQL),
    (crm.merge_upsert_deals, crm.MERGE_UPSERT_DEALS_SQL),
    (crm.sync_deals_append_new, crm.SYNC_DEALS_APPEND_NEW_SQL),
    (crm.reconcile_deleted_deals, crm.RECONCILE_DELETED_DEALS_SQL),
    (crm.prune_history, crm.PRUNE_HISTORY_SQL),
    (crm.crm_sync_all, crm.CRM_SYNC_ALL_SQL),
    (crm_reports.duplicate_keys, crm_reports.DUPLICATE_KEYS_SQL),
    (crm_reports.oldest_version, crm_reports.OLDEST_VERSION_SQL),
    (crm_reports.delete_oldest_versions, crm_reports.DELETE_OLDEST_VERSIONS_SQL),
    (crm_reports.cross_tenant_ids, crm_reports.CROSS_TENANT_IDS_SQL),
    (crm_reports.quarantine_bad_deals, crm_reports.QUARANTINE_BAD_DEALS_SQL),
    (crm_reports.unwrap_anomalies, crm_reports.UNWRAP_ANOMALIES_SQL),
    (crm_reports.stale_deliveries, crm_reports.STALE_DELIVERIES_SQL),
    (crm_reports.daily_change_volume, crm_reports.DAILY_CHANGE_VOLUME_SQL),
    (crm_reports.deal_funnel_value, crm_reports.DEAL_FUNNEL_VALUE_SQL),
    (crm_reports.won_deals_monthly, crm_reports.WON_DEALS_MONTHLY_SQL),
    (crm_reports.owner_workload, crm_reports.OWNER_WORKLOAD_SQL),
    (crm_reports.deal_version_history, crm_reports.DEAL_VERSION_HISTORY_SQL),
    (crm_reports.slice_by_date, crm_reports.SLICE_BY_DATE_SQL),
    (crm_reports.org_deal_reconciliation, crm_reports.ORG_DEAL_RECONCILIATION_SQL),
    (crm_reports.orphan_references, crm_reports.ORPHAN_REFERENCES_SQL),
    (crm_reports.person_contacts, crm_reports.PERSON_CONTACTS_SQL),
    (crm_reports.product_price_matrix, crm_reports.PRODUCT_PRICE_MATRIX_SQL),
    (config.param_lookup, ledger.PARAM_LOOKUP_SQL),
    (config.enabled_feeds, config.ENABLED_FEEDS_SQL),
    (config.tenant_setting, config.TENANT_SETTING_SQL),
    (config.pe_jobs, config.PE_JOBS_SQL),
    (config.merge_insert_only_jobs, config.MERGE_INSERT_ONLY_JOBS_SQL),
    (ledger.batch_status, ledger.BATCH_STATUS_SQL),
    (ledger.latest_batches, ledger.LATEST_BATCHES_SQL),
    (ledger.job_audit, ledger.JOB_AUDIT_SQL),
    (ledger.extract_window, ledger.EXTRACT_WINDOW_SQL),
    (ledger.advance_watermark, ledger.ADVANCE_WATERMARK_SQL),
    (ledger.open_extract_batches, ledger.OPEN_EXTRACT_BATCHES_SQL),
    (ledger.open_load_batches, ledger.OPEN_LOAD_BATCHES_SQL),
    (ledger.watermark_trajectory, ledger.WATERMARK_TRAJECTORY_SQL),
    (ledger.rerun_candidates, ledger.RERUN_CANDIDATES_SQL),
    (ledger.ledger_extremes, ledger.LEDGER_EXTREMES_SQL),
    (ledger.error_context, ledger.ERROR_CONTEXT_SQL),
    (ledger.error_log, ledger.ERROR_LOG_SQL),
    (ledger.latest_failure, ledger.LATEST_FAILURE_SQL),
    (ledger.job_duration_anomalies, ledger.JOB_DURATION_ANOMALIES_SQL),
    (ledger.expired_files, ledger.EXPIRED_FILES_SQL),
    (erp.refresh_source_stats, erp.REFRESH_SOURCE_STATS_SQL),
    (erp.chunk_plan, erp.CHUNK_PLAN_SQL),
    (erp.regular_extract_jobs, erp.REGULAR_EXTRACT_JOBS_SQL),
    (erp.load_job_list, erp.LOAD_JOB_LIST_SQL),
    (erp.load_summary, erp.LOAD_SUMMARY_SQL),
    (erp.attach_load_config, erp.ATTACH_LOAD_CONFIG_SQL),
    (erp.landing_file_inventory, erp.LANDING_FILE_INVENTORY_SQL),
    (erp.full_load_aging_lines, erp.FULL_LOAD_AGING_LINES_SQL),
    (erp.incremental_load_aging_lines, erp.INCREMENTAL_LOAD_AGING_LINES_SQL),
    (erp.replay_incremental_loads, erp.REPLAY_INCREMENTAL_LOADS_SQL),
    (erp.late_aging_rows, erp.LATE_AGING_ROWS_SQL),
    (erp.sentinel_audit, erp.SENTINEL_AUDIT_SQL),
    (erp.chunked_extract_code_combos, erp.CHUNKED_EXTRACT_CODE_COMBOS_SQL),
    (erp.delta_extract_code_combos, erp.DELTA_EXTRACT_CODE_COMBOS_SQL),
    (erp.landing_chunk_gaps, erp.LANDING_CHUNK_GAPS_SQL),
    (ledger.extract_window_gaps, ledger.EXTRACT_WINDOW_GAPS_SQL),
    (erp.alternate_account_resolution, erp.ALTERNATE_ACCOUNT_RESOLUTION_SQL),
    (staging.csv_export_deals, staging.CSV_EXPORT_DEALS_SQL),
    (staging.copy_into_products, staging.COPY_INTO_PRODUCTS_SQL),
    (transforms.sql_transform_query, transforms.SQL_TRANSFORM_SQL),
    (transforms.rebuild_headcount_window, transforms.REBUILD_HEADCOUNT_WINDOW_SQL),
    (crm.pull_deals_from_api, crm.PULL_DEALS_FROM_API_SQL),
    (crm_analysis.manifest_drift, crm_analysis.MANIFEST_DRIFT_SQL),
    (crm_analysis.open_deal_value_daily, crm_analysis.OPEN_DEAL_VALUE_DAILY_SQL),
    (crm_analysis.revenue_forecast, crm_analysis.REVENUE_FORECAST_SQL),
    (crm_analysis.neglected_accounts, crm_analysis.NEGLECTED_ACCOUNTS_SQL),
    (crm_analysis.unify_contacts, crm_analysis.UNIFY_CONTACTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, sf, query, sql):
    base = data_dir(sf)
    assert_same(query(spark, base), duck(base), sql, json_cols=JSON_COLS)


def test_daily_cycle_ends_with_the_incremental_load(spark):
    from sluice.plans import cycles

    base = data_dir("sf0.001")
    assert_same(cycles.daily_erp_cycle(spark, base), duck(base), erp.INCREMENTAL_LOAD_AGING_LINES_SQL)
