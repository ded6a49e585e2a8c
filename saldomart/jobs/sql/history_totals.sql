select object_name, row_count, amount_total, undated_rows, open_amount
from etl_full_refresh
left join (
    select 'fact_vendor_ledger_entries', count(*) - count(due_date_id)
    from fact_vendor_ledger_entries
    union all select 'fact_customer_ledger_entries', count(*) - count(due_date_id)
    from fact_customer_ledger_entries
    union all select 'fact_plan_costs', count(*) - count(plan_date_id) from fact_plan_costs
) undated (object_name, undated_rows) using (object_name)
left join (
    select 'stg_vendor_ledger_entries', total(remaining_amount_lcy)
    from stg_vendor_ledger_entries where open
    union all select 'stg_customer_ledger_entries', total(remaining_amount_lcy)
    from stg_customer_ledger_entries where open
    union all select 'fact_vendor_ledger_entries', total(remaining_amount_lcy)
    from fact_vendor_ledger_entries where open
    union all select 'fact_customer_ledger_entries', total(remaining_amount_lcy)
    from fact_customer_ledger_entries where open
    union all select 'v_vendor_ledger_entries', total(remaining_amount_lcy)
    from v_vendor_ledger_entries where open
    union all select 'v_customer_ledger_entries', total(remaining_amount_lcy)
    from v_customer_ledger_entries where open
) unsettled (object_name, open_amount) using (object_name)
