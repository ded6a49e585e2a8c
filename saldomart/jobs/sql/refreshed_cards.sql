-- The refreshed master tables as far as control totals depend on them: by their numbers.
select
    table_name, 0 as row_no, member_no as vendor_no, member_no as customer_no,
    member_no as project_no, member_no as cost_center_code, member_name as vendor_name,
    member_name as customer_name, member_name as description, member_name as cost_center_name,
    null as search_name, null as post_code, null as country_region_code, null as phone_no,
    null as blocked, null as status, null as project_manager_resource_no,
    null as project_manager_name, null as starting_date, null as ending_date, null as totaling
from refresh_master_tables
