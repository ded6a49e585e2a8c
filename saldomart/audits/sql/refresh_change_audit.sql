with versions as (
    select distinct on (side, ledger, entry_no)
        side, ledger, entry_no, posting_date, if(ledger = 'gl', amount, amount_lcy) as amount, open
    from (
        select 'old' as side, 'gl' as ledger, * from stg_gl_ledger_entries
        union all by name select 'old' as side, 'vendor' as ledger, * from stg_vendor_ledger_entries
        union all by name
        select 'old' as side, 'customer' as ledger, * from stg_customer_ledger_entries
        union all by name select 'new' as side, 'gl' as ledger, * from refreshed_gl_entries
        union all by name select 'new' as side, 'vendor' as ledger, * from refreshed_vendor_ledger
        union all by name
        select 'new' as side, 'customer' as ledger, * from refreshed_customer_ledger
    )
    where entry_no is not null
    order by side, ledger, entry_no, row_no
)
select
    ledger, entry_no,
    if(o.side is null, 'added', if(n.side is null, 'removed', 'changed')) as change_kind,
    o.posting_date as old_posting_date, n.posting_date as new_posting_date, o.amount as old_amount,
    n.amount as new_amount, o.open as old_open, n.open as new_open
from (select * from versions where side = 'old') o
full join (select * from versions where side = 'new') n using (ledger, entry_no)
where o.side is null
    or n.side is null
    or (o.posting_date, o.amount, o.open) is distinct from (n.posting_date, n.amount, n.open)
