select
    posting_date, posting_year, d.quarter as posting_quarter, d.month as posting_month,
    d.month_name as posting_month_name, due_date, vendor_no, v.vendor_name, project_no,
    project_name, status as project_status, cost_center_code, cost_center_name, document_no,
    external_document_no, document_type, description, currency_code, amount, amount_lcy,
    remaining_amount, remaining_amount_lcy, open, open_status
from party_entries
left join dim_date d on date_value = posting_date
left join dim_vendor v using (vendor_no)
left join dim_project using (project_no)
left join dim_cost_center using (cost_center_code)
where ledger = 'vendor'
