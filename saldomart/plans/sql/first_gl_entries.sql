-- Each general ledger entry once, with its calendar and path.
select
    entry_no as source_entry_no, g.*, year(posting_date)::int as posting_year,
    month(posting_date)::int as posting_month, strftime(posting_date, '%Y-%m') as year_month, p.*
from (select distinct on (entry_no) * from stg_gl_ledger_entries order by entry_no, row_no) g
left join dim_gl_account a using (gl_account_no)
left join dim_pnl_structure p on p.pnl_structure_id = a.pnl_structure_id
where entry_no is not null
