with stretches as (
    select
        *,
        sum(abs(amount_lcy)) over (
            partition by customer_no, sign(amount_lcy) order by posting_date, source_entry_no
        ) as high,
        high - abs(amount_lcy) as low
    from party_entries
    where customer_no is not null and amount_lcy != 0
)
select
    charge.source_entry_no as charge_entry_no, credit.source_entry_no as credit_entry_no,
    charge.customer_no,
    (least(charge.high, credit.high) - greatest(charge.low, credit.low))::decimal(18, 2)
        as matched_amount,
    (credit.posting_date - charge.posting_date)::int as days_to_pay
from stretches charge
join stretches credit
    on credit.customer_no = charge.customer_no and credit.low < charge.high
        and charge.low < credit.high
where charge.amount_lcy > 0 and credit.amount_lcy < 0
