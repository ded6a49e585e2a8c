select
    table_name, source_rows, early_rows, undated_rows, len(keys) as loaded_rows,
    list_unique(keys)::bigint as distinct_keys, len(keys) - list_count(keys) as keyless_rows
from (
    select
        table_name, len(days) as source_rows,
        len([day for day in days if day < date '2024-01-01']) as early_rows,
        len(days) - list_count(days) as undated_rows, keys
    from (
        values
            ('stg_gl_ledger_entries', array(select posting_date from cleaned_gl_entries),
                array(select entry_no::varchar from stg_gl_ledger_entries)),
            ('stg_vendor_ledger_entries', array(select posting_date from cleaned_vendor_ledger),
                array(select entry_no::varchar from stg_vendor_ledger_entries)),
            ('stg_customer_ledger_entries', array(select posting_date from cleaned_customer_ledger),
                array(select entry_no::varchar from stg_customer_ledger_entries))
    ) ledgers (table_name, days, keys)
    union all select 'stg_vendors', count(*), 0, 0, array(select vendor_no from stg_vendors)
    from vendor_master
    union all select 'stg_customers', count(*), 0, 0, array(select customer_no from stg_customers)
    from customer_master
    union all select 'stg_projects', count(*), 0, 0, array(select project_no from stg_projects)
    from project_master
    union all
    select 'stg_cost_centers', count(*), 0, 0, array(select cost_center_code from stg_cost_centers)
    from cost_centers
    union all
    select
        'stg_financial_statement_layout', count(*), 0, 0,
        array(select gl_account_no from stg_financial_statement_layout)
    from pnl_layout
    union all select 'stg_plan_values', count(*), 0, 0, array(select vendor_no from stg_plan_values)
    from cost_plan
)
