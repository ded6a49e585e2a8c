select
    document_no, vendor_no, count(source_entry_no) as gl_entry_count,
    total(if(pnl_structure_id is null, 0, amount)) as cost_amount, gl_entry_count > 0 as is_matched
from (
    select document_no, first(vendor_no order by entry_no, row_no) as vendor_no
    from stg_vendor_ledger_entries
    where document_no is not null
    group by document_no
)
left join first_gl_entries using (document_no)
group by document_no, vendor_no
