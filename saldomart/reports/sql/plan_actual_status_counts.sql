select
    analysis_year, analysis_month, comparison_status, count(*) as line_count,
    total(actual_amount) as actual_amount, total(plan_amount) as plan_amount
from v_plan_actual_vendor
group by all
