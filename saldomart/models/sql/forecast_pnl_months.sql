-- Partial: without the forecast.
select
    pnl_level_1, '2026' || suffix as year_month,
    total(if(posted = '2026' || suffix, -amount, 0)) as actual_amount,
    total(if(posted = '2025' || suffix, -amount, 0)) as prior_year_amount
from (
    select pnl_level_1, year_month as posted, amount, unnest(['-01', '-02', '-03']) as suffix
    from pnl_entries
)
where pnl_level_1 is not null
group by pnl_level_1, suffix
having min(posted) < '2026'
