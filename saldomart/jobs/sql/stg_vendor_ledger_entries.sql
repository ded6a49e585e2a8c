select * from cleaned_vendor_ledger where posting_date >= (from start_day)
