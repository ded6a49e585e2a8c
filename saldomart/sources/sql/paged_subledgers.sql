select * replace (as_integer(entry_no) as entry_no,
    as_integer(dimension_set_id) as dimension_set_id)
from (
    select
        row_no, service, first_field('entry_no') as entry_no,
        first_field('vendor_no') as vendor_no, first_field('vendor_name') as vendor_name,
        first_field('customer_no') as customer_no, first_field('customer_name') as customer_name,
        first_field('posting_date') as posting_date, first_field('document_no') as document_no,
        first_field('external_document_no') as external_document_no,
        first_field('description') as description, first_field('amount') as amount,
        first_field('amount_lcy') as amount_lcy,
        first_field('remaining_amount') as remaining_amount,
        first_field('remaining_amount', 'remaining_amt') as remaining_amt,
        first_field('remaining_amount_lcy', 'remaining_amt_lcy') as remaining_amt_lcy,
        first_field('sales_lcy') as sales_lcy,
        first_field('global_dimension_1_code') as global_dimension_1_code,
        first_field('global_dimension_2_code') as global_dimension_2_code,
        first_field('dimension_set_id') as dimension_set_id,
        first_field('document_type') as document_type,
        first_field('currency_code') as currency_code, first_field('due_date') as due_date,
        first_field('open') as open
    from page_fields
    where service in ('vendor_ledger', 'customer_ledger')
    group by row_no, service
)
