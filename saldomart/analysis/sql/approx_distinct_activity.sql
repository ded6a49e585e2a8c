-- Partial: the true numbers, which the job only estimates.
select
    period, pnl_level_0, count(*) as entry_count, count(distinct document_no) as approx_documents,
    count(distinct vendor_no) as approx_vendors, count(distinct project_no) as approx_projects
from (select *, unnest([year_month, year_month[:4]]) as period from pnl_entries)
group by all
