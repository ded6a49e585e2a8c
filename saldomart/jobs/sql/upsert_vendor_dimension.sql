-- Partial: without the id.
select
    vendor_no,
    arg_max(
        columns(['vendor_name', 'search_name', 'post_code', 'country_region_code', 'phone_no',
            'blocked']),
        coalesce(run_date, '-infinity')
    ),
    max(run_date) as last_run_date, count(*) = count(run_date) as is_new
from (select * from dim_vendor union all by name select * from run_vendor_cards)
group by vendor_no
