select
    year_month, depth, if(depth >= 1, pnl_level_00, null) as pnl_level_00,
    if(depth >= 2, pnl_level_0, null) as pnl_level_0,
    if(depth >= 3, pnl_level_1, null) as pnl_level_1,
    if(depth >= 4, pnl_level_2, null) as pnl_level_2,
    if(depth >= 5, pnl_level_3, null) as pnl_level_3,
    count(*) as entry_count, total(-amount) as result_amount
from (select *, unnest([0, 1, 2, 3, 4, 5]) as depth from pnl_entries)
group by all
