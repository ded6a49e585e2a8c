select 'vendor' as member_kind, vendor_no as member_no, posting_date as used_on
from stg_vendor_ledger_entries
union all select 'vendor', vendor_no, plan_date from stg_plan_values
union all select 'customer', customer_no, posting_date from stg_customer_ledger_entries
union all select 'project', job_no, posting_date from stg_gl_ledger_entries
union all select 'project', global_dimension_2_code, posting_date from stg_gl_ledger_entries
union all select 'project', global_dimension_2_code, posting_date from stg_vendor_ledger_entries
union all select 'project', global_dimension_2_code, posting_date from stg_customer_ledger_entries
union all select 'cost_center', global_dimension_1_code, posting_date from stg_gl_ledger_entries
union all select 'cost_center', global_dimension_1_code, posting_date from stg_vendor_ledger_entries
union all
select 'cost_center', global_dimension_1_code, posting_date from stg_customer_ledger_entries
