select
    row_no, entry_no, as_text(customer_no) as customer_no, as_text(customer_name) as customer_name,
    as_date(posting_date) as posting_date, as_text(document_no) as document_no,
    as_text(external_document_no) as external_document_no, as_text(description) as description,
    as_amount(amount) as amount, as_amount(amount_lcy) as amount_lcy,
    as_amount(remaining_amt) as remaining_amount,
    as_amount(remaining_amt_lcy) as remaining_amount_lcy, as_amount(sales_lcy) as sales_lcy,
    as_text(global_dimension_1_code) as global_dimension_1_code,
    as_text(global_dimension_2_code) as global_dimension_2_code, dimension_set_id,
    as_text(document_type) as document_type, as_text(currency_code) as currency_code,
    as_date(due_date) as due_date, as_flag(open) as open, 'NAV' as source_system
from customer_ledger
