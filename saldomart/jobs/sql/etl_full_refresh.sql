select
    object_name,
    case split_part(object_name, '_', 1) when 'stg' then 'staging' when 'v' then 'view' else 'mart'
    end as layer,
    row_count, amount_total
from (
    select 'stg_gl_ledger_entries', count(*), total(amount) from stg_gl_ledger_entries
    union all select 'stg_vendor_ledger_entries', count(*), total(amount_lcy)
    from stg_vendor_ledger_entries
    union all select 'stg_customer_ledger_entries', count(*), total(amount_lcy)
    from stg_customer_ledger_entries
    union all select 'stg_vendors', count(*), null from stg_vendors
    union all select 'stg_customers', count(*), null from stg_customers
    union all select 'stg_projects', count(*), null from stg_projects
    union all select 'stg_cost_centers', count(*), null from stg_cost_centers
    union all select 'stg_financial_statement_layout', count(*), null
    from stg_financial_statement_layout
    union all select 'stg_plan_values', count(*), total(plan_amount) from stg_plan_values
    union all select 'dim_date', count(*), null from dim_date
    union all select 'dim_pnl_structure', count(*), null from dim_pnl_structure
    union all select 'dim_gl_account', count(*), null from dim_gl_account
    union all select 'dim_vendor', count(*), null from dim_vendor
    union all select 'dim_customer', count(*), null from dim_customer
    union all select 'dim_project', count(*), null from dim_project
    union all select 'dim_cost_center', count(*), null from dim_cost_center
    union all select 'fact_gl_entries', count(*), total(amount) from fact_gl_entries
    union all select 'fact_vendor_ledger_entries', count(*), total(amount_lcy)
    from fact_vendor_ledger_entries
    union all select 'fact_customer_ledger_entries', count(*), total(amount_lcy)
    from fact_customer_ledger_entries
    union all select 'fact_plan_costs', count(*), total(plan_amount) from fact_plan_costs
    union all select 'v_gl_entries', count(*), total(amount) from v_gl_entries
    union all select 'v_vendor_ledger_entries', count(*), total(amount_lcy)
    from v_vendor_ledger_entries
    union all select 'v_customer_ledger_entries', count(*), total(amount_lcy)
    from v_customer_ledger_entries
    union all select 'v_plan_actual_vendor', count(*), total(variance_amount)
    from v_plan_actual_vendor
) objects (object_name, row_count, amount_total)
