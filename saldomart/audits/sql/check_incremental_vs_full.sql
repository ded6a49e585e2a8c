select
    window_days, year_month, count(*) as full_entries,
    count(*) filter (delay > window_days) as missed_entries, total(effect) as full_result,
    total(if(delay > window_days, effect, 0)) as missed_result
from (
    select
        unnest([14, 30, 90]) as window_days, year_month,
        system_created_at::date - g.posting_date as delay,
        if(pnl_structure_id is null, 0, -g.amount) as effect
    from first_gl_entries g
    join gl_entries using (row_no)
)
group by all
