select
    *, -project_costs::double / nullif(revenue, 0)::double as project_ratio,
    -personnel_costs::double / nullif(revenue, 0)::double as personnel_ratio,
    -operating_costs::double / nullif(revenue, 0)::double as operating_ratio
from (
    select
        period, total(if(pnl_level_0 = 'A. Revenue', -amount, 0)) as revenue,
        total(if(pnl_level_0 = 'B. Project costs', -amount, 0)) as project_costs,
        total(if(pnl_level_0 = 'C. Personnel costs', -amount, 0)) as personnel_costs,
        total(if(pnl_level_0 = 'D. Operating costs', -amount, 0)) as operating_costs
    from (select *, unnest([year_month, year_month[:4]]) as period from pnl_entries)
    group by period
)
