-- Every record of every readable page. Its row_no gives the load order, and follows all rows of a
-- full extract.
select
    (1::bigint << 62) + row_number() over (order by run_date, page_id, record_no) as row_no, *
from (
    select
        page_id, run_date, service, unnest(items) as item,
        generate_subscripts(items, 1)::int as record_no
    from (select *, json_extract(page, '$.value[*]') as items from parsed_pages)
)
where json_type(item) = 'OBJECT'
