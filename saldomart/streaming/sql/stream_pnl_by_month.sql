select year_month, pnl_level_00, pnl_level_0, count(*) as entry_count,
    total(-amount) as result_amount
from pnl_entries
group by all
