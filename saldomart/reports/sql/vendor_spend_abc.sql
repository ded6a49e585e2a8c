select
    posting_year, vendor_no, vendor_name, blocked, spend, spend_rank,
    so_far::double / whole::double as cumulative_share,
    case when so_far - spend < whole * 0.8 then 'A' when so_far - spend < whole * 0.95 then 'B'
    else 'C' end as abc_class
from (
    select
        *, row_number() over ranked as spend_rank, sum(spend) over ranked as so_far,
        sum(spend) over (partition by posting_year) as whole
    from (select posting_year, vendor_no, total(amount) as spend from pnl_entries group by all)
    where vendor_no is not null and spend > 0
    window ranked as (partition by posting_year order by spend desc, vendor_no)
)
left join dim_vendor using (vendor_no)
