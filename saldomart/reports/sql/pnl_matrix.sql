select
    posting_year, pnl_level_00, pnl_level_0, pnl_level_1, pnl_level_2, pnl_level_3,
    total(if(posting_month = 1, -amount, 0)) as m01,
    total(if(posting_month = 2, -amount, 0)) as m02,
    total(if(posting_month = 3, -amount, 0)) as m03,
    total(if(posting_month = 4, -amount, 0)) as m04,
    total(if(posting_month = 5, -amount, 0)) as m05,
    total(if(posting_month = 6, -amount, 0)) as m06,
    total(if(posting_month = 7, -amount, 0)) as m07,
    total(if(posting_month = 8, -amount, 0)) as m08,
    total(if(posting_month = 9, -amount, 0)) as m09,
    total(if(posting_month = 10, -amount, 0)) as m10,
    total(if(posting_month = 11, -amount, 0)) as m11,
    total(if(posting_month = 12, -amount, 0)) as m12, total(-amount) as year_total
from pnl_entries
group by all
