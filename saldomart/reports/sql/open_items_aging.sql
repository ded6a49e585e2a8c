select
    ledger, party_no, count(*) as open_count, total(if(age <= 0, owed, 0)) as not_due,
    total(if(age > 0 and age <= 30, owed, 0)) as days_1_30,
    total(if(age > 30 and age <= 60, owed, 0)) as days_31_60,
    total(if(age > 60 and age <= 90, owed, 0)) as days_61_90,
    total(if(age > 90, owed, 0)) as days_over_90,
    total(if(due_date is null, owed, 0)) as no_due_date, total(owed) as open_amount
from (select *, date '2026-06-30' - due_date as age, remaining_amount_lcy as owed
    from party_entries)
where open
group by all
