select source_entry_no, row_number() over (order by source_entry_no) as gl_entry_id
from first_gl_entries
