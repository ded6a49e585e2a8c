select
    row_no, first_field('vendor_no', 'no', 'no_', 'number') as no_,
    first_field('vendor_name', 'name') as name, first_field('search_name') as search_name,
    first_field('post_code') as post_code,
    first_field('country_region_code') as country_region_code,
    first_field('phone_no', 'phone_no_') as phone_no, first_field('blocked') as blocked
from page_fields
where service = 'vendor_master'
group by row_no
