select distinct on (run_date, vendor_no) *
from read_vendor_pages
semi join complete_runs using (run_date)
where vendor_no is not null
order by run_date, vendor_no, vendor_name, page_id, record_no
