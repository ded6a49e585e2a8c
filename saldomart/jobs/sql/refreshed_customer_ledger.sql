select *
from (
    select * from stg_customer_ledger_entries
    union all by name
    select run_date, cleaned.*
    from {cleaned_customer_ledger: customer_ledger=paged_customer_ledger} cleaned
    join page_items using (row_no)
    semi join complete_runs using (run_date)
) loaded
anti join complete_runs later
    on later.run_date > coalesce(loaded.run_date, '-infinity') and posting_date >= window_start
