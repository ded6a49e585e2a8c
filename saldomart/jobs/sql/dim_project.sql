-- Partial: without the id.
select
    project_no, description as project_name, status, project_manager_resource_no,
    project_manager_name, customer_no, starting_date, ending_date
from (select distinct on (project_no) * from stg_projects order by project_no, description, row_no)
full join (
    select distinct member_no as project_no from member_uses where member_kind = 'project'
) using (project_no)
where project_no is not null
