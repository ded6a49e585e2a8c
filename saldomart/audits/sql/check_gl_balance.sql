select
    coalesce(year_month, 'all') as period, count(*) as entry_count,
    count(*) - count(amount) as null_amounts, total(greatest(amount, 0)) as debit,
    total(greatest(-amount, 0)) as credit, total(amount) as balance, balance = 0 as is_balanced
from first_gl_entries
group by rollup (year_month)
