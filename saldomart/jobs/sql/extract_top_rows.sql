select 'gl_entries' as source_table, row_no, entry_no, posting_date, null::varchar as member_no
from (select * from stg_gl_ledger_entries order by row_no limit 1000)
union all select 'vendor_ledger', row_no, entry_no, posting_date, null
from (select * from stg_vendor_ledger_entries order by row_no limit 1000)
union all select 'customer_ledger', row_no, entry_no, posting_date, null
from (select * from stg_customer_ledger_entries order by row_no limit 1000)
union all select 'vendor_master', row_no, null, null, vendor_no
from (select * from stg_vendors order by row_no limit 1000)
union all select 'customer_master', row_no, null, null, customer_no
from (select * from stg_customers order by row_no limit 1000)
union all select 'project_master', row_no, null, null, project_no
from (select * from stg_projects order by row_no limit 1000)
union all select 'cost_centers', row_no, null, null, cost_center_code
from (select * from stg_cost_centers order by row_no limit 1000)
