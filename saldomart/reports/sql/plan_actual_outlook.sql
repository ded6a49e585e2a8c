select
    vendor_no, pnl_level_1, total(if(analysis_month <= 6, actual_amount, 0)) as actual_ytd,
    total(if(analysis_month <= 6, plan_amount, 0)) as plan_ytd, total(plan_amount) as plan_year,
    total(if(analysis_month <= 6, actual_amount, plan_amount)) as outlook,
    (outlook - plan_year)::decimal(28, 2) as outlook_variance,
    min(analysis_month) filter (analysis_month <= 6 and variance_so_far > 0) as first_overrun_month
from (
    select
        *,
        sum(variance_amount) over (partition by vendor_no, pnl_level_1 order by analysis_month)
            as variance_so_far
    from v_plan_actual_vendor
    where analysis_year = 2026
)
group by vendor_no, pnl_level_1
