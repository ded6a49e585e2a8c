-- Partial: without the ids of the entry and its members.
select
    source_entry_no, p.date_id as posting_date_id, d.date_id as due_date_id, customer_no,
    project_no, cost_center_code, document_no, external_document_no, document_type, description,
    currency_code, amount, amount_lcy, remaining_amount, remaining_amount_lcy, sales_lcy, open
from party_entries
left join dim_date p on p.date_value = posting_date
left join dim_date d on d.date_value = due_date
where ledger = 'customer'
