select
    year_month, revenue, ebitda, ebitda::double / nullif(revenue, 0)::double as ebitda_margin,
    (sum(revenue) over so_far)::decimal(28, 2) as revenue_ytd,
    (sum(ebitda) over so_far)::decimal(28, 2) as ebitda_ytd,
    ebitda_ytd::double / nullif(revenue_ytd, 0)::double as ebitda_margin_ytd
from (
    select
        posting_year, year_month, total(if(pnl_level_0 = 'A. Revenue', -amount, 0)) as revenue,
        total(if(pnl_level_00 = 'EBITDA', -amount, 0)) as ebitda
    from pnl_entries
    group by all
)
window so_far as (partition by posting_year order by year_month)
