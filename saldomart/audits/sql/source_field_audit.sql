-- Partial: without the column that a field feeds.
select
    service, field_name, name as normalized_name, count(distinct row_no) as record_count,
    count(distinct row_no) filter (as_text(value) is not null) as filled_count,
    min(run_date) as first_run, max(run_date) as last_run
from page_fields
where field_name is not null
    and service in ('gl_entries', 'vendor_ledger', 'customer_ledger', 'vendor_master',
        'customer_master', 'project_master', 'cost_centers')
group by all
