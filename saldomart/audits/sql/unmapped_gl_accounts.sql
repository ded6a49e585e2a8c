select
    gl_account_no, a.gl_account_name,
    case
        when gl_account_no is null then 'no_account'
        when gl_account_no in (select gl_account_no from stg_financial_statement_layout)
            then 'no_levels'
        else 'not_in_layout'
    end as reason,
    count(*) as entry_count, total(amount) as amount_total, max(posting_date) as last_posted
from first_gl_entries g
left join dim_gl_account a using (gl_account_no)
where g.pnl_structure_id is null
group by gl_account_no, a.gl_account_name
