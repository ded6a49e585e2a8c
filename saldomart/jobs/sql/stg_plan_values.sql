select
    as_text(level_1) as pnl_level_1, as_text(level_2) as pnl_level_2,
    as_text(level_3) as pnl_level_3, as_text(coalesce(kreditor_nr, kreditor)) as vendor_no,
    as_text(kreditor_name) as vendor_name, as_text(frequenz) as frequency, plan_date,
    year(plan_date)::int as plan_year, month(plan_date)::int as plan_month,
    as_amount(coalesce(betrag, amount)) as plan_amount, 'EXCEL' as source_system
from (select *, as_date(datum) as plan_date from cost_plan)
