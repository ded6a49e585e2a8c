select
    row_no, as_text(code) as cost_center_code, as_text(coalesce(name, name_2)) as cost_center_name,
    as_text(line_type) as line_type, as_text(totaling) as totaling,
    try_cast(as_integer(sorting_order) as int) as sorting_order,
    as_amount(net_change) as net_change, as_amount(balance_at_date) as balance_at_date,
    as_amount(balance_to_allocate) as balance_to_allocate, as_text(cost_subtype) as cost_subtype,
    as_text(responsible_person) as responsible_person, as_flag(blocked) as blocked,
    as_flag(new_page) as new_page, as_flag(blank_line) as blank_line, as_text(comment) as comment,
    as_text(cost_type_filter) as cost_type_filter, as_text(date_filter) as date_filter,
    'NAV' as source_system
from cost_centers
