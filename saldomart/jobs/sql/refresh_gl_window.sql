select run_date, entry_no, posting_date, document_no, gl_account_no, amount, reversed
from refreshed_gl_entries
