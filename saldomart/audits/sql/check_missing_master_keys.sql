select member_kind, member_no, count(*) as use_count, max(used_on) as last_used
from member_uses
anti join (
    select 'vendor' as member_kind, vendor_no as member_no from stg_vendors
    union all select 'customer', customer_no from stg_customers
    union all select 'project', project_no from stg_projects
    union all select 'cost_center', cost_center_code from stg_cost_centers
) using (member_kind, member_no)
where member_no is not null
group by all
