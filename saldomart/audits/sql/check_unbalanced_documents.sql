select
    document_no, count(*) as entry_count, count(*) - count(amount) as null_amounts,
    total(amount) as balance, min(posting_date) as first_date, max(posting_date) as last_date
from first_gl_entries
group by document_no
having balance != 0 or null_amounts > 0
