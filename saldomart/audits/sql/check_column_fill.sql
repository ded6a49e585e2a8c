select table_name, column_name, row_count, filled_rows
from (
    select 'stg_gl_ledger_entries' as table_name, count(*) as row_count, count(columns(*))
    from stg_gl_ledger_entries
    union all by name
    select 'stg_vendor_ledger_entries' as table_name, count(*) as row_count, count(columns(*))
    from stg_vendor_ledger_entries
    union all by name
    select 'stg_customer_ledger_entries' as table_name, count(*) as row_count, count(columns(*))
    from stg_customer_ledger_entries
    union all by name
    select 'stg_vendors' as table_name, count(*) as row_count, count(columns(*)) from stg_vendors
    union all by name
    select 'stg_customers' as table_name, count(*) as row_count, count(columns(*))
    from stg_customers
    union all by name
    select 'stg_projects' as table_name, count(*) as row_count, count(columns(*)) from stg_projects
    union all by name
    select 'stg_cost_centers' as table_name, count(*) as row_count, count(columns(*))
    from stg_cost_centers
    union all by name
    select 'stg_financial_statement_layout' as table_name, count(*) as row_count, count(columns(*))
    from stg_financial_statement_layout
    union all by name
    select 'stg_plan_values' as table_name, count(*) as row_count, count(columns(*))
    from stg_plan_values
)
unpivot (
    filled_rows for column_name in (columns(* exclude (table_name, row_count, row_no,
        source_system)))
)
