select
    row_no, entry_no, as_date(posting_date) as posting_date, as_text(document_no) as document_no,
    as_text(document_type) as document_type, as_text(g_l_account_no) as gl_account_no,
    as_text(g_l_account_name) as gl_account_name, as_text(description) as description,
    as_amount(amount) as amount, as_text(job_no) as job_no,
    as_text(global_dimension_1_code) as global_dimension_1_code,
    as_text(global_dimension_2_code) as global_dimension_2_code, dimension_set_id,
    as_text(source_code) as source_code, as_text(reason_code) as reason_code,
    as_text(gen_posting_type) as gen_posting_type,
    as_text(gen_bus_posting_group) as gen_bus_posting_group,
    as_text(gen_prod_posting_group) as gen_prod_posting_group,
    as_text(external_document_no) as external_document_no, as_text(user_id) as user_id,
    as_flag(reversed) as reversed, reversed_by_entry_no, reversed_entry_no, 'NAV' as source_system
from gl_entries
