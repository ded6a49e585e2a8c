select * from cleaned_customer_ledger where posting_date >= (from start_day)
