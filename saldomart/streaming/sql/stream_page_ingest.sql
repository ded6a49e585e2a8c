select
    run_date, service, count(*) as record_count, count(distinct entry_no) as distinct_keys,
    total(amount) as amount_total
from (
    select row_no, entry_no, as_amount(amount) as amount from paged_gl_entries
    union all select row_no, entry_no, as_amount(amount_lcy) from paged_subledgers
)
join page_items using (row_no)
group by all
union all
select run_date, service, count(*), count(distinct member_no), null from paged_members group by all
