select
    strftime(month_start, '%Y-%m') as year_month, pnl_structure_id, vendor_no, actual_amount,
    plan_amount, (actual_amount - plan_amount)::decimal(28, 2) as overrun_amount
from compared_lines
where plan_amount > 0 and actual_amount > plan_amount
