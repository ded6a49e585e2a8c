-- Each vendor and customer entry once.
select distinct on (ledger, entry_no)
    * replace (if(due_date >= (from start_day), due_date, null) as due_date),
    entry_no as source_entry_no, coalesce(vendor_no, customer_no) as party_no,
    year(posting_date)::int as posting_year, global_dimension_2_code as project_no,
    global_dimension_1_code as cost_center_code,
    if(open is null, 'Unknown', if(open, 'Open', 'Closed')) as open_status
from (
    select 'vendor' as ledger, * from stg_vendor_ledger_entries
    union all by name select 'customer' as ledger, * from stg_customer_ledger_entries
)
where entry_no is not null
order by ledger, entry_no, row_no
