select
    row_no, as_text(no_) as project_no, as_text(description) as description,
    as_text(status) as status,
    as_text(coalesce(person_responsible, project_manager)) as project_manager_resource_no,
    as_text(project_manager_name) as project_manager_name,
    as_text(bill_to_customer_no) as customer_no, as_date(starting_date) as starting_date,
    as_date(ending_date) as ending_date, 'NAV' as source_system
from project_master
