-- Number and name of every master card in the pages.
select row_no, run_date, service, as_text(number) as member_no, as_text(title) as member_name
from (
    select
        row_no, run_date, service,
        case service
            when 'vendor_master' then first_field('vendor_no', 'no', 'no_', 'number')
            when 'customer_master' then first_field('customer_no', 'no', 'no_', 'number')
            when 'project_master' then first_field('project_no', 'no', 'no_')
            else first_field('cost_center_code', 'code')
        end as number,
        case service
            when 'vendor_master' then first_field('vendor_name', 'name')
            when 'customer_master' then first_field('customer_name', 'name')
            when 'project_master' then first_field('description', 'name')
            else first_field('cost_center_name', 'name', 'name_2')
        end as title
    from page_fields
    where service in ('vendor_master', 'customer_master', 'project_master', 'cost_centers')
    group by row_no, run_date, service
)
