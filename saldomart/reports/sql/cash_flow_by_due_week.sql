select *, (sum(net_flow) over (order by week_start))::decimal(28, 2) as cumulative_flow
from (
    select
        date_trunc('week', greatest(due_date, date '2026-06-30'))::date as week_start,
        count(*) as item_count, total(if(ledger = 'customer', remaining_amount_lcy, 0)) as receipts,
        total(if(ledger = 'vendor', remaining_amount_lcy, 0)) as payments,
        total(remaining_amount_lcy) as net_flow
    from party_entries
    where open
    group by all
)
