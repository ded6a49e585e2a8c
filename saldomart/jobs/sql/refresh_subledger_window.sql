select
    ledger, run_date, entry_no, coalesce(vendor_no, customer_no) as party_no, posting_date,
    due_date, document_no, amount_lcy, remaining_amount, remaining_amount_lcy, open
from (
    select 'vendor' as ledger, * from refreshed_vendor_ledger
    union all by name select 'customer' as ledger, * from refreshed_customer_ledger
)
