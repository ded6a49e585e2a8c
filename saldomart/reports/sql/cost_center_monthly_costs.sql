select
    *,
    cost_amount::double
        / nullif(sum(cost_amount) over (partition by year_month, pnl_level_0), 0)::double
        as block_share
from (
    select
        year_month, cost_center_code, cost_center_name, pnl_level_0, count(*) as entry_count,
        total(amount) as cost_amount
    from pnl_entries
    left join dim_cost_center using (cost_center_code)
    where pnl_level_0 is distinct from 'A. Revenue'
    group by all
)
