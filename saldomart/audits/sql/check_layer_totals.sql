select
    dataset, s.n as staged_rows, s.amount as staged_amount, s.n - f.n as dropped_rows,
    (s.amount - f.amount)::decimal(28, 2) as dropped_amount, f.n as fact_rows,
    f.amount as fact_amount, v.n as view_rows, v.amount as view_amount
from (
    select 'gl', count(*), total(amount) from stg_gl_ledger_entries
    union all select 'vendor', count(*), total(amount_lcy) from stg_vendor_ledger_entries
    union all select 'customer', count(*), total(amount_lcy) from stg_customer_ledger_entries
    union all select 'plan', count(*), total(plan_amount) from stg_plan_values
) s (dataset, n, amount)
join (
    select 'gl', count(*), total(amount) from fact_gl_entries
    union all select 'vendor', count(*), total(amount_lcy) from fact_vendor_ledger_entries
    union all select 'customer', count(*), total(amount_lcy) from fact_customer_ledger_entries
    union all select 'plan', count(*), total(plan_amount) from fact_plan_costs
) f (dataset, n, amount) using (dataset)
join (
    select 'gl', count(*), total(amount) from v_gl_entries
    union all select 'vendor', count(*), total(amount_lcy) from v_vendor_ledger_entries
    union all select 'customer', count(*), total(amount_lcy) from v_customer_ledger_entries
    union all select 'plan', count(*), total(plan_amount) from v_plan_actual_vendor
) v (dataset, n, amount) using (dataset)
