select
    year_month, pnl_level_00, pnl_level_0, pnl_level_1, pnl_level_2, pnl_level_3,
    count(*) as entry_count, total(-amount) as result_amount
from pnl_entries
group by all
