select
    table_name, entry_no, member_no, count(*) as row_count,
    count(distinct version) as version_count, min(row_no) as first_row_no
from (
    select table_name, entry_no, member_no, row_no, row(*columns(* exclude (row_no))) as version
    from (
        select 'stg_gl_ledger_entries' as table_name, * from stg_gl_ledger_entries
        union all by name
        select 'stg_vendor_ledger_entries' as table_name, * from stg_vendor_ledger_entries
        union all by name
        select 'stg_customer_ledger_entries' as table_name, * from stg_customer_ledger_entries
        union all by name select 'stg_vendors' as table_name, vendor_no as member_no, *
        from stg_vendors
        union all by name select 'stg_customers' as table_name, customer_no as member_no, *
        from stg_customers
        union all by name select 'stg_projects' as table_name, project_no as member_no, *
        from stg_projects
        union all by name select 'stg_cost_centers' as table_name, cost_center_code as member_no, *
        from stg_cost_centers
    )
)
where entry_no is not null or member_no is not null
group by all
having count(*) > 1
