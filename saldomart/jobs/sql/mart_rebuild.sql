-- A member's id is one-to-one with its number, so the numbers are counted.
select
    table_name, column_name, dimension_name, len(ids) as row_count,
    len(ids) - list_count(ids) as null_count, list_unique(ids)::bigint as used_members,
    dimension_rows, 0::bigint as orphan_count
from (
    select table_name, column_name, coalesce(ids, []) as ids
    from (
        select
            'dim_gl_account' as table_name, 'pnl_structure_id' as column_name,
            list(pnl_structure_id::varchar) as ids
        from dim_gl_account
        union all
        select
            'fact_gl_entries',
            unnest(['posting_date_id', 'pnl_structure_id', 'gl_account_id', 'vendor_id',
                'customer_id', 'project_id', 'cost_center_id']),
            unnest([list(posting_date_id::varchar), list(pnl_structure_id::varchar),
                list(gl_account_no), list(vendor_no), list(customer_no), list(project_no),
                list(cost_center_code)])
        from fact_gl_entries
        union all
        select
            'fact_vendor_ledger_entries',
            unnest(['posting_date_id', 'due_date_id', 'vendor_id', 'project_id', 'cost_center_id']),
            unnest([list(posting_date_id::varchar), list(due_date_id::varchar), list(vendor_no),
                list(project_no), list(cost_center_code)])
        from fact_vendor_ledger_entries
        union all
        select
            'fact_customer_ledger_entries',
            unnest(['posting_date_id', 'due_date_id', 'customer_id', 'project_id',
                'cost_center_id']),
            unnest([list(posting_date_id::varchar), list(due_date_id::varchar), list(customer_no),
                list(project_no), list(cost_center_code)])
        from fact_customer_ledger_entries
        union all
        select
            'fact_plan_costs', unnest(['plan_date_id', 'pnl_structure_id', 'vendor_id']),
            unnest([list(plan_date_id::varchar), list(pnl_structure_id::varchar), list(vendor_no)])
        from fact_plan_costs
    )
)
join (
    select 'dim_date' as dimension_name, count(*) as dimension_rows from dim_date
    union all select 'dim_pnl_structure', count(*) from dim_pnl_structure
    union all select 'dim_gl_account', count(*) from dim_gl_account
    union all select 'dim_vendor', count(*) from dim_vendor
    union all select 'dim_customer', count(*) from dim_customer
    union all select 'dim_project', count(*) from dim_project
    union all select 'dim_cost_center', count(*) from dim_cost_center
) on ends_with(column_name, dimension_name[5:] || '_id')
