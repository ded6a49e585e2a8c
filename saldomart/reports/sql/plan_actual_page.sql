select
    analysis_year, vendor_no, vendor_name, pnl_level_1, actual_amount, plan_amount, variance_amount,
    percent_of_plan(variance_amount) as variance_percent,
    both_lines, actual_only_lines, plan_only_lines, empty_lines
from (
    select
        analysis_year, vendor_no, vendor_name, pnl_level_1, total(actual_amount) as actual_amount,
        total(plan_amount) as plan_amount, total(variance_amount) as variance_amount,
        count(*) filter (comparison_status = 'Plan and actual') as both_lines,
        count(*) filter (comparison_status = 'Actual without plan') as actual_only_lines,
        count(*) filter (comparison_status = 'Plan without actual') as plan_only_lines,
        count(*) filter (comparison_status = 'No values') as empty_lines
    from v_plan_actual_vendor
    group by all
)
