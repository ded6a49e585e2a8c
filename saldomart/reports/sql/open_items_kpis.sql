select
    vendor_no, v.vendor_name, posting_year,
    count(distinct document_no) filter (document_type = 'Invoice') as invoice_count,
    count(*) filter (open_status = 'Open') as open_count,
    count(*) filter (open_status = 'Closed') as closed_count,
    count(*) filter (open_status = 'Unknown') as unknown_count,
    total(if(open, remaining_amount_lcy, 0)) as open_amount,
    total(if(open and due_date < date '2026-06-30', remaining_amount_lcy, 0)) as overdue_amount
from party_entries
left join dim_vendor v using (vendor_no)
where ledger = 'vendor'
group by all
