select
    source_entry_no, vendor_no, v.vendor_name,
    row_number() over (partition by vendor_no order by due_date, source_entry_no) as list_position,
    project_no, document_no, document_type, posting_date, due_date,
    (greatest(date '2026-06-30', due_date) - due_date)::int as days_overdue, remaining_amount_lcy
from party_entries
left join dim_vendor v using (vendor_no)
where ledger = 'vendor' and open
