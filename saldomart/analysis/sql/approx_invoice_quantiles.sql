-- Partial: all sizes of each group, of which the job estimates the quantiles.
select ledger, posting_year, currency_code, list_sort(list(abs(amount_lcy))) as sizes
from party_entries
where document_type = 'Invoice' and amount_lcy is not null
group by all
