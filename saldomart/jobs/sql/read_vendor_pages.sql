select page_id, record_no, run_date, cleaned.* exclude (row_no, source_system)
from {stg_vendors: vendor_master=paged_vendors} cleaned
join page_items using (row_no)
