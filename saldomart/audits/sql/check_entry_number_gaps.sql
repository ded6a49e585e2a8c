select previous + 1 as gap_start, entry_no - 1 as gap_end, entry_no - previous - 1 as missing_count
from (select entry_no, lag(entry_no) over (order by entry_no) as previous from gl_entries)
where entry_no - previous > 1
