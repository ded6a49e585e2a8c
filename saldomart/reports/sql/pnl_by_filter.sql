select
    filter_kind, member_no, posting_year, posting_month, pnl_level_0, count(*) as entry_count,
    total(-amount) as result_amount
from (
    select
        *, unnest(['customer', 'vendor', 'project']) as filter_kind,
        unnest([customer_no, vendor_no, project_no]) as member_no
    from pnl_entries
)
where member_no is not null
group by all
