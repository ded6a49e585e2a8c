select
    phase, year(month_start)::int as analysis_year, month(month_start)::int as analysis_month,
    count(*) as line_count, total(actual_amount) as actual_amount, total(plan_amount) as plan_amount
from (
    select 'after_stop' as phase, * from compared_lines
    union all
    select 'after_restart', *
    from {compared_lines:
        stg_gl_ledger_entries=refreshed_gl_entries
        stg_vendor_ledger_entries=refreshed_vendor_ledger
    }
)
group by all
