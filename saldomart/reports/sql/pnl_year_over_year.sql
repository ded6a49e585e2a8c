select
    pnl_level_0, pnl_level_1, year_month, result_amount,
    lag(result_amount, 12) over timeline as prior_year_amount,
    (result_amount - prior_year_amount)::double / nullif(abs(prior_year_amount), 0)::double
        as change_ratio,
    (sum(result_amount) over (timeline rows 11 preceding))::decimal(28, 2) as rolling_12_months
from (
    select pnl_level_0, pnl_level_1, year_month, total(-amount) as result_amount
    from (
        select pnl_level_0, pnl_level_1, year_month, amount from pnl_entries
        union all
        select *, unnest(array(select year_month from posting_months)), 0
        from (select distinct pnl_level_0, pnl_level_1 from pnl_entries)
    )
    where year_month between (select min(year_month) from pnl_entries)
        and (select max(year_month) from pnl_entries)
    group by all
)
window timeline as (partition by pnl_level_0, pnl_level_1 order by year_month)
