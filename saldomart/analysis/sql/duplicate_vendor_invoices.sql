select
    source_entry_no, first(source_entry_no) over copies as original_entry_no, vendor_no,
    invoice_key,
    document_no, amount_lcy, (posting_date - first(posting_date) over copies)::int as days_apart,
    open
from (
    select *, upper(regexp_replace(external_document_no, '[^0-9A-Za-z]', '', 'g')) as invoice_key
    from party_entries
)
where document_type = 'Invoice' and vendor_no is not null and amount_lcy is not null
    and invoice_key != ''
window copies as (partition by vendor_no, invoice_key, amount_lcy order by source_entry_no)
qualify source_entry_no != original_entry_no
