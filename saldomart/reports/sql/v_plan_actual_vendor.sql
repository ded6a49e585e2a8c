select
    d.year as analysis_year, d.month as analysis_month, d.month_name as analysis_month_name,
    d.quarter as analysis_quarter, pnl_level_00, pnl_level_0, pnl_level_1, pnl_level_2,
    pnl_level_3, vendor_no, vendor_name, frequency, actual_amount, plan_amount,
    (actual_amount - plan_amount)::decimal(28, 2) as variance_amount,
    percent_of_plan(variance_amount) as variance_percent,
    case
        when actual_amount = 0 and plan_amount = 0 then 'No values'
        when plan_amount = 0 then 'Actual without plan'
        when actual_amount = 0 then 'Plan without actual'
        else 'Plan and actual'
    end as comparison_status
from compared_lines
left join dim_date d on date_value = greatest(month_start, (select min(date_value) from dim_date))
left join dim_pnl_structure using (pnl_structure_id)
left join dim_vendor using (vendor_no)
