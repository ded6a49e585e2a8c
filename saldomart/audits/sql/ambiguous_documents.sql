select
    ledger, document_no, party_count, chosen_party_no, count(source_entry_no) as gl_entry_count,
    total(if(pnl_structure_id is null, 0, amount)) as pnl_amount
from (
    select
        ledger, document_no, count(distinct party_no) as party_count,
        first(party_no order by entry_no, row_no) as chosen_party_no
    from (
        select 'vendor' as ledger, vendor_no as party_no, * from stg_vendor_ledger_entries
        union all by name
        select 'customer' as ledger, customer_no as party_no, * from stg_customer_ledger_entries
    )
    group by all
)
left join first_gl_entries using (document_no)
where document_no is not null and party_count > 1
group by all
