select
    ledger, posting_year, open_status, count(*) as entry_count, total(amount_lcy) as amount_total,
    total(remaining_amount_lcy) as remaining_total
from party_entries
group by all
