select
    posting_date, posting_year, d.quarter as posting_quarter, posting_month,
    d.month_name as posting_month_name, g.gl_account_no, a.gl_account_name, pnl_level_00,
    pnl_level_0, pnl_level_1, pnl_level_2, pnl_level_3, g.vendor_no, vendor_name, g.customer_no,
    customer_name, g.project_no, project_name, status as project_status, project_manager_name,
    starting_date as project_starting_date, ending_date as project_ending_date,
    g.cost_center_code, cost_center_name, document_no, external_document_no, document_type,
    description, amount
from attributed_gl_entries g
left join dim_date d on date_value = posting_date
left join dim_gl_account a using (gl_account_no)
left join dim_vendor using (vendor_no)
left join dim_customer using (customer_no)
left join dim_project using (project_no)
left join dim_cost_center using (cost_center_code)
