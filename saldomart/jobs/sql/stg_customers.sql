select
    row_no, as_text(no_) as customer_no, as_text(name) as customer_name,
    as_text(phone_no) as phone_no, 'NAV' as source_system
from customer_master
