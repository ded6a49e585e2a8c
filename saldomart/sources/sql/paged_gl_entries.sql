select
    row_no, as_integer(entry_no) as entry_no, as_integer(dimension_set_id) as dimension_set_id,
    as_integer(reversed_by_entry_no) as reversed_by_entry_no,
    as_integer(reversed_entry_no) as reversed_entry_no,
    * exclude (row_no, entry_no, dimension_set_id, reversed_by_entry_no, reversed_entry_no)
from (
    select
        row_no, first_field('entry_no') as entry_no, first_field('posting_date') as posting_date,
        first_field('document_no') as document_no, first_field('document_type') as document_type,
        first_field('gl_account_no', 'g_l_account_no') as g_l_account_no,
        first_field('gl_account_name', 'g_l_account_name') as g_l_account_name,
        first_field('description') as description, first_field('amount') as amount,
        first_field('job_no') as job_no,
        first_field('global_dimension_1_code') as global_dimension_1_code,
        first_field('global_dimension_2_code') as global_dimension_2_code,
        first_field('dimension_set_id') as dimension_set_id,
        first_field('source_code') as source_code, first_field('reason_code') as reason_code,
        first_field('gen_posting_type') as gen_posting_type,
        first_field('gen_bus_posting_group') as gen_bus_posting_group,
        first_field('gen_prod_posting_group') as gen_prod_posting_group,
        first_field('external_document_no') as external_document_no,
        first_field('user_id') as user_id, first_field('reversed') as reversed,
        first_field('reversed_by_entry_no') as reversed_by_entry_no,
        first_field('reversed_entry_no') as reversed_entry_no
    from page_fields
    where service = 'gl_entries'
    group by row_no
)
