select
    *,
    sum(broken_requests) over run = 0
        and list_has_all(
            list(service) over run,
            ['gl_entries', 'vendor_ledger', 'customer_ledger', 'vendor_master', 'customer_master',
                'project_master', 'cost_centers']
        ) as run_complete
from (
    select
        run_date, service, count(*) as request_count,
        count(*) filter (
            readable = 0
            or numbers != range(1, readable + 1)
            or links != [number < readable for number in numbers]
        ) as broken_requests,
        sum(readable)::bigint as readable_pages, sum(unreadable)::bigint as unreadable_pages,
        coalesce(sum(records), 0)::bigint as record_count
    from (
        select
            run_date, service, count(page) as readable, count(*) - count(page) as unreadable,
            sum(records) as records,
            list(page_no order by page_no) filter (page is not null) as numbers,
            list(coalesce(page ->> '$."@odata.nextLink"', '') != '' order by page_no)
                filter (page is not null) as links
        from parsed_pages
        left join (select page_id, count(*) as records from page_items group by all) using (page_id)
        group by run_date, service, request_id
    )
    group by all
)
window run as (partition by run_date)
