-- Partial: without the score.
select source_entry_no, customer_no, posting_date, open as still_open
from party_entries
where ledger = 'customer' and document_type = 'Invoice' and open is not null
    and posting_date >= date '2025-07-01'
