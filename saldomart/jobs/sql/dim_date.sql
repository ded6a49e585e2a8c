select
    strftime(date_value, '%Y%m%d')::int as date_id, date_value, year(date_value)::int as year,
    quarter(date_value)::int as quarter, month(date_value)::int as month,
    ['Januar', 'Februar', 'März', 'April', 'Mai', 'Juni', 'Juli', 'August', 'September',
        'Oktober', 'November', 'Dezember'][month(date_value)] as month_name,
    day(date_value)::int as day, strftime(date_value, '%Y-%m') as year_month
from (
    select unnest(
        generate_series(greatest(min(used), (from start_day)), max(used), interval 1 day)
    )::date as date_value
    from (
        select posting_date as used from stg_gl_ledger_entries
        union all select unnest([posting_date, due_date]) from stg_vendor_ledger_entries
        union all select unnest([posting_date, due_date]) from stg_customer_ledger_entries
        union all select plan_date from stg_plan_values
    )
)
