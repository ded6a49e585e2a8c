select
    g.*, v.vendor_no, c.customer_no,
    [job_no, g.global_dimension_2_code, v.global_dimension_2_code, c.global_dimension_2_code]
        as project_offers,
    [null, g.global_dimension_1_code, v.global_dimension_1_code, c.global_dimension_1_code]
        as cost_center_offers,
    list_any_value(project_offers) as project_no,
    list_any_value(cost_center_offers) as cost_center_code
from first_gl_entries g
left join (
    select distinct on (document_no) * from stg_vendor_ledger_entries
    order by document_no, entry_no, row_no
) v on v.document_no = g.document_no
left join (
    select distinct on (document_no) * from stg_customer_ledger_entries
    order by document_no, entry_no, row_no
) c on c.document_no = g.document_no
