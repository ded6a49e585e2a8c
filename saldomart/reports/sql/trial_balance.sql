select
    gl_account_no, year_month,
    (sum(debit - credit) over so_far - debit + credit)::decimal(28, 2) as opening_balance,
    debit, credit, (sum(debit - credit) over so_far)::decimal(28, 2) as closing_balance
from (
    select
        gl_account_no, year_month, total(greatest(amount, 0)) as debit,
        total(greatest(-amount, 0)) as credit
    from (
        select gl_account_no, year_month, amount from first_gl_entries
        union all
        select gl_account_no, year_month, 0
        from (select gl_account_no, min(year_month) as since from first_gl_entries group by all)
        join posting_months on year_month >= since
    )
    where gl_account_no is not null
        and year_month <= (
            select max(year_month) from first_gl_entries where gl_account_no is not null
        )
    group by all
)
window so_far as (partition by gl_account_no order by year_month)
