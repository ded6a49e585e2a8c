-- Partial: without the account's own id.
select gl_account_no, max(gl_account_name) as gl_account_name,
    min(pnl_structure_id) as pnl_structure_id
from stg_financial_statement_layout l
left join dim_pnl_structure p
    on [l.pnl_level_00, l.pnl_level_0, l.pnl_level_1, l.pnl_level_2, l.pnl_level_3]
    is not distinct
    from [p.pnl_level_00, p.pnl_level_0, p.pnl_level_1, p.pnl_level_2, p.pnl_level_3]
where gl_account_no is not null
group by gl_account_no
union all
select gl_account_no, max(gl_account_name), null
from stg_gl_ledger_entries
anti join stg_financial_statement_layout using (gl_account_no)
where gl_account_no is not null
group by gl_account_no
