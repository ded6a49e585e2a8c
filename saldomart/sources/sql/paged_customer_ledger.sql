select * from paged_subledgers where service = 'customer_ledger'
