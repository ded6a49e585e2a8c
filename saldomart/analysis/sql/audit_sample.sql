select
    *,
    ((running_amount * 100)::hugeint // 2500000
        - ((running_amount - abs(amount)) * 100)::hugeint // 2500000)::bigint as hit_count
from (
    select
        source_entry_no, document_no, gl_account_no, amount,
        (sum(abs(amount)) over (order by source_entry_no))::decimal(28, 2) as running_amount
    from first_gl_entries
)
where hit_count > 0
