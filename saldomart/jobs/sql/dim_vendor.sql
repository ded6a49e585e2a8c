-- Partial: without the id.
select
    vendor_no, coalesce(vendor_name, other_name) as vendor_name, search_name, post_code,
    country_region_code, phone_no, blocked
from (select distinct on (vendor_no) * from stg_vendors order by vendor_no, vendor_name, row_no)
full join (
    select vendor_no, max(vendor_name) as other_name
    from (
        select vendor_no, vendor_name from stg_vendor_ledger_entries
        union all select vendor_no, vendor_name from stg_plan_values
    )
    group by vendor_no
) using (vendor_no)
where vendor_no is not null
