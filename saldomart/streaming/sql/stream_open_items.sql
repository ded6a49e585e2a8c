select
    vendor_no, count(*) as open_count, total(remaining_amount_lcy) as open_amount,
    total(if(due_date < date '2026-07-20', remaining_amount_lcy, 0)) as overdue_amount
from (
    select distinct on (entry_no) *
    from (
        (select distinct on (entry_no) * from stg_vendor_ledger_entries order by entry_no, row_no)
        union all select * from {cleaned_vendor_ledger: vendor_ledger=paged_vendor_ledger}
    )
    order by entry_no, row_no desc
)
where entry_no is not null and open
group by vendor_no
