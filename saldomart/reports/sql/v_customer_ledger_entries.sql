-- Partial: without the ids of the entry and its members.
select
    p.date_id as posting_date_id, posting_date, posting_year, p.quarter as posting_quarter,
    p.month as posting_month, p.month_name as posting_month_name,
    p.year_month as posting_year_month, d.date_id as due_date_id, due_date, d.year as due_year,
    d.month as due_month, d.month_name as due_month_name, d.year_month as due_year_month,
    e.customer_no, c.customer_name, phone_no as customer_phone_no, project_no, project_name,
    status as project_status, cost_center_code, cost_center_name, source_entry_no, document_no,
    external_document_no, document_type, description, currency_code, amount, amount_lcy,
    remaining_amount, remaining_amount_lcy, sales_lcy, open, open_status
from party_entries e
left join dim_date p on p.date_value = posting_date
left join dim_date d on d.date_value = due_date
left join dim_customer c using (customer_no)
left join dim_project using (project_no)
left join dim_cost_center using (cost_center_code)
where ledger = 'customer'
