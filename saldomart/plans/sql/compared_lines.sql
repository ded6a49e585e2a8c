select
    month_start, pnl_structure_id, vendor_no, max(frequency) as frequency,
    total(amount) as actual_amount, total(plan_amount) as plan_amount
from (
    select date_trunc('month', posting_date)::date as month_start, pnl_structure_id, vendor_no,
        amount
    from pnl_entries
    where vendor_no is not null and posting_date >= (from start_day)
    union all by name
    select date_trunc('month', plan_date)::date as month_start, *
    from resolved_plan_values
    where plan_amount is not null and plan_date >= (from start_day)
)
group by all
