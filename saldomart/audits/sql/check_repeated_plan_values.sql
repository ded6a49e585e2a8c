select
    pnl_level_1, pnl_level_2, pnl_level_3, vendor_no, plan_date, plan_amount, count(*) as row_count,
    (sum(plan_amount) - plan_amount)::decimal(28, 2) as surplus_amount
from stg_plan_values
where plan_amount != 0
group by pnl_level_1, pnl_level_2, pnl_level_3, vendor_no, plan_date, plan_amount
having count(*) > 1
