-- Partial: without the suggestion.
select source_entry_no, gl_account_no, pnl_level_1 as actual_level_1
from first_gl_entries
where posting_date >= date '2026-01-01' and gl_account_no[1] not in ('1', '2')
