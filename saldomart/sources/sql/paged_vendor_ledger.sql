select * from paged_subledgers where service = 'vendor_ledger'
