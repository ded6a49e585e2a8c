select
    year_month, member_kind,
    case
        when offers[1] is not null then 'job_no'
        when offers[2] is not null then 'own_code'
        when offers[3] is not null then 'vendor_document'
        when offers[4] is not null then 'customer_document'
        else 'none'
    end as origin,
    count(*) as entry_count, total(amount) as amount_total
from (
    select 'project' as member_kind, project_offers as offers, year_month, amount from pnl_entries
    union all select 'cost_center', cost_center_offers, year_month, amount from pnl_entries
)
group by all
