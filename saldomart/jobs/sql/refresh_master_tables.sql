select 'stg_' || replace(service, '_master', 's') as table_name, run_date, member_no, member_name
from paged_members
where run_date = (select max(run_date) from complete_runs)
union all
select *
from (
    select 'stg_vendors', null, vendor_no, vendor_name from stg_vendors
    union all select 'stg_customers', null, customer_no, customer_name from stg_customers
    union all select 'stg_projects', null, project_no, description from stg_projects
    union all
    select 'stg_cost_centers', null, cost_center_code, cost_center_name from stg_cost_centers
)
where not exists (select * from complete_runs)
