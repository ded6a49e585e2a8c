-- Partial: without the ids of the value and its vendor.
select date_id as plan_date_id, pnl_structure_id, vendor_no, frequency, plan_amount
from resolved_plan_values
left join dim_date on date_value = plan_date
where plan_amount is not null
