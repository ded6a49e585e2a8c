-- Partial: without the ids of the entry and its members.
select
    source_entry_no, date_id as posting_date_id, pnl_structure_id, gl_account_no, vendor_no,
    customer_no, project_no, cost_center_code, document_no, external_document_no, document_type,
    description, source_code, amount
from attributed_gl_entries
left join dim_date on date_value = posting_date
