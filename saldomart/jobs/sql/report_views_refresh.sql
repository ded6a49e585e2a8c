select
    view_name, report_year, count(*) as row_count, count(distinct party_no) as party_count,
    total(amount) as amount_total
from (
    select 'v_gl_entries', posting_year, vendor_no, amount from v_gl_entries
    union all select 'v_vendor_ledger_entries', posting_year, vendor_no, amount_lcy
    from v_vendor_ledger_entries
    union all select 'v_customer_ledger_entries', posting_year, customer_no, amount_lcy
    from v_customer_ledger_entries
    union all select 'v_plan_actual_vendor', analysis_year, vendor_no, variance_amount
    from v_plan_actual_vendor
) shown (view_name, report_year, party_no, amount)
group by all
