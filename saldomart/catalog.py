"""Job registry for the CLI. Each job takes a session and a source folder as its first arguments."""

from saldomart.analysis import (
    cost_center_rollup,
    duplicates,
    estimates,
    payments,
    reversals,
    sampling,
)
from saldomart.audits import balances, extracts, increments, keys, mappings
from saldomart.jobs import (
    ingest,
    load,
    mart,
    recovery,
    refresh,
    revisions,
    staging,
    vendors,
)
from saldomart.models import anomalies, forecast, payment_risk, suggestions
from saldomart.reports import budget, controlling, flat_views, open_items, pnl, rankings
from saldomart.streaming import ledger, pages

LOADS = (
    load.etl_full_refresh,
    load.etl_incremental_refresh,
    load.mart_rebuild,
    load.report_views_refresh,
    load.check_mart_keys,
    load.publish_mart_catalog,
    revisions.load_budget_sheets,
    revisions.move_start_date,
    recovery.etl_restart_after_stop,
    staging.staging_load,
    staging.stg_gl_ledger_entries,
    staging.stg_vendor_ledger_entries,
    staging.stg_customer_ledger_entries,
    staging.stg_vendors,
    staging.stg_customers,
    staging.stg_projects,
    staging.stg_cost_centers,
    staging.stg_financial_statement_layout,
    staging.stg_plan_values,
    staging.extract_top_rows,
    refresh.refresh_gl_window,
    refresh.refresh_subledger_window,
    refresh.refresh_master_tables,
    mart.dim_date,
    mart.dim_pnl_structure,
    mart.dim_gl_account,
    mart.dim_vendor,
    mart.dim_customer,
    mart.dim_project,
    mart.dim_cost_center,
    mart.fact_gl_entries,
    mart.fact_vendor_ledger_entries,
    mart.fact_customer_ledger_entries,
    mart.fact_plan_costs,
    mart.gl_dense_ids,
    ingest.read_gl_pages,
    ingest.read_vendor_pages,
    ingest.read_plan_sheets,
    vendors.upsert_vendor_dimension,
    vendors.vendor_master_history,
)

REPORTS = (
    flat_views.v_gl_entries,
    flat_views.v_vendor_ledger_entries,
    flat_views.v_customer_ledger_entries,
    flat_views.v_plan_actual_vendor,
    pnl.pnl_matrix,
    pnl.pnl_subtotals,
    pnl.pnl_by_filter,
    pnl.kpi_ebitda,
    pnl.kpi_cost_ratios,
    pnl.pnl_year_over_year,
    pnl.pnl_by_month,
    budget.plan_actual_page,
    budget.plan_actual_outlook,
    budget.plan_actual_status_counts,
    budget.draft_budget_changes,
    open_items.open_items_kpis,
    open_items.open_items_list,
    open_items.open_items_aging,
    open_items.cash_flow_by_due_week,
    open_items.open_status_counts,
    controlling.project_profitability,
    controlling.cost_center_monthly_costs,
    controlling.trial_balance,
    rankings.vendor_spend_abc,
    rankings.top_customers_by_year,
)

AUDITS = (
    balances.check_gl_balance,
    balances.check_unbalanced_documents,
    balances.check_layer_totals,
    balances.check_subledger_vs_gl,
    extracts.check_column_fill,
    extracts.check_extract_runs,
    extracts.source_field_audit,
    extracts.unreadable_values,
    increments.check_incremental_vs_full,
    increments.refresh_change_audit,
    keys.check_repeated_keys,
    keys.check_repeated_plan_values,
    keys.check_missing_master_keys,
    keys.check_entry_number_gaps,
    mappings.unmapped_gl_accounts,
    mappings.ambiguous_accounts,
    mappings.ambiguous_documents,
    mappings.gl_attribution_sources,
    mappings.plan_path_matches,
)

ANALYSES = (
    cost_center_rollup.cost_center_totals,
    duplicates.duplicate_vendor_invoices,
    duplicates.duplicate_vendor_groups,
    estimates.approx_distinct_activity,
    estimates.approx_invoice_quantiles,
    payments.fifo_payment_matching,
    reversals.reversal_chains,
    sampling.audit_sample,
)

MODELS = (
    anomalies.posting_anomaly_scores,
    forecast.forecast_pnl_months,
    payment_risk.predict_unpaid_invoices,
    suggestions.suggest_pnl_line,
    suggestions.suggest_cost_center,
)

STREAMS = (
    ledger.stream_gl_fact_load,
    ledger.stream_pnl_by_month,
    ledger.stream_document_match,
    ledger.stream_budget_overruns,
    pages.stream_page_ingest,
    pages.stream_open_items,
)

JOBS = {
    job.__name__: job for job in LOADS + REPORTS + AUDITS + ANALYSES + MODELS + STREAMS
}

# Append-only streaming tables; stored rows must be resolved to their current state on read.
LIVE_TABLES = {table.name: table for table in ledger.TABLES + pages.TABLES}
