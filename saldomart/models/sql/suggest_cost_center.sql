-- Partial: without the suggestion.
select source_entry_no, global_dimension_1_code as actual_code
from pnl_entries
where posting_date >= date '2026-01-01'
