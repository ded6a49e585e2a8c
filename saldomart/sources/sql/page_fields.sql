select
    row_no, run_date, service, field.id as field_no, field.key as field_name,
    lower(regexp_replace(
        replace(coalesce(as_text(field.key), ''), '@odata.etag', 'odata_etag'), '[ ./-]', '_', 'g'
    )) as name,
    field.value ->> '$' as value
from page_items
left join json_each(item) as field on true
