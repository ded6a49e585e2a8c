-- Partial: without the id.
select customer_no, coalesce(customer_name, other_name) as customer_name, phone_no
from (
    select distinct on (customer_no) *
    from stg_customers order by customer_no, customer_name, row_no
)
full join (
    select customer_no, max(customer_name) as other_name
    from stg_customer_ledger_entries
    group by customer_no
) using (customer_no)
where customer_no is not null
