"""Named jobs and reports, each a function (spark, base_dir) -> DataFrame."""

from __future__ import annotations

from sluice.plans import config, crm, crm_analysis, crm_reports, cycles, erp, ledger, scoring, staging, transforms

JOBS = {
    # CRM snapshot jobs and the CRM track
    "sync_deals": crm.sync_deals, "sync_organizations": crm.sync_organizations, "sync_persons": crm.sync_persons,
    "sync_products": crm.sync_products, "split_product_history": crm.split_product_history,
    "crm_sync_all": crm.crm_sync_all, "feed_summary": crm.feed_summary,
    # ERP track
    "daily_erp_cycle": cycles.daily_erp_cycle, "refresh_source_stats": erp.refresh_source_stats,
    "incremental_load_aging_lines": erp.incremental_load_aging_lines, "full_load_aging_lines": erp.full_load_aging_lines,
    "delta_extract_code_combos": erp.delta_extract_code_combos, "chunked_extract_code_combos": erp.chunked_extract_code_combos,
    "load_summary": erp.load_summary, "sql_transform": transforms.sql_transform_query,
    "rebuild_headcount_window": transforms.rebuild_headcount_window,
    # Run ledger
    "batch_status": ledger.batch_status, "job_audit": ledger.job_audit, "extract_window": ledger.extract_window,
    "error_log": ledger.error_log, "rerun_candidates": ledger.rerun_candidates, "expired_files": ledger.expired_files,
    "param_lookup": config.param_lookup, "enabled_feeds": config.enabled_feeds,
    # Checks and reports
    "quarantine_bad_deals": crm_reports.quarantine_bad_deals, "orphan_references": crm_reports.orphan_references,
    "stale_deliveries": crm_reports.stale_deliveries, "deal_funnel_value": crm_reports.deal_funnel_value,
    "won_deals_monthly": crm_reports.won_deals_monthly, "owner_workload": crm_reports.owner_workload,
    "sentinel_audit": erp.sentinel_audit, "extract_window_gaps": ledger.extract_window_gaps,
    "landing_chunk_gaps": erp.landing_chunk_gaps, "csv_export_deals": staging.csv_export_deals,
    "deal_win_scoring": scoring.deal_win_scoring,
    "pull_deals_from_api": crm.pull_deals_from_api, "manifest_drift": crm_analysis.manifest_drift,
    "open_deal_value_daily": crm_analysis.open_deal_value_daily, "revenue_forecast": crm_analysis.revenue_forecast,
    "neglected_accounts": crm_analysis.neglected_accounts, "unify_contacts": crm_analysis.unify_contacts,
}
