-- Every month from the first through the last general ledger posting.
select distinct year_month
from dim_date
where year_month between (select min(year_month) from first_gl_entries)
    and (select max(year_month) from first_gl_entries)
