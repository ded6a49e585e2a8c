select
    row_no, as_text(no_) as vendor_no, as_text(name) as vendor_name,
    as_text(search_name) as search_name, as_text(post_code) as post_code,
    as_text(country_region_code) as country_region_code, as_text(phone_no) as phone_no,
    as_text(blocked) is not null as blocked, 'NAV' as source_system
from vendor_master
