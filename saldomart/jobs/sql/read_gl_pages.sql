select page_id, record_no, run_date, cleaned.* exclude (row_no, source_system)
from {cleaned_gl_entries: gl_entries=paged_gl_entries} cleaned
join page_items using (row_no)
