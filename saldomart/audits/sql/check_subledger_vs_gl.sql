select
    ledger, document_no, count(*) filter (side = 'sub') as subledger_entries,
    count(*) filter (side = 'gl') as gl_entry_count, total(amount_lcy) as subledger_amount,
    total(amount) as gl_amount, (subledger_amount - gl_amount)::decimal(28, 2) as difference
from (
    select 'sub' as side, ledger, document_no, amount_lcy, null as amount from party_entries
    union all
    select 'gl', if(gl_account_no like '2%', 'vendor', 'customer'), document_no, null, amount
    from first_gl_entries
    where gl_account_no in ('21000', '21100', '12000', '12100')
)
group by ledger, document_no
having difference != 0 or count(distinct side) = 1
