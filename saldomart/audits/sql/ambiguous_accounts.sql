select
    a.gl_account_no, p.* exclude (pnl_structure_id), path_count,
    count(source_entry_no) as entry_count, total(amount) as amount_total
from (
    select
        gl_account_no,
        count(distinct [pnl_level_00, pnl_level_0, pnl_level_1, pnl_level_2, pnl_level_3])
            as path_count
    from stg_financial_statement_layout
    where coalesce(pnl_level_00, pnl_level_0, pnl_level_1, pnl_level_2, pnl_level_3) is not null
    group by gl_account_no
)
join dim_gl_account a using (gl_account_no)
join dim_pnl_structure p using (pnl_structure_id)
left join first_gl_entries g on g.gl_account_no = a.gl_account_no
where path_count > 1
group by all
