select
    v.pnl_level_1, v.pnl_level_2, v.pnl_level_3,
    (
        select count(distinct [l.pnl_level_00, l.pnl_level_0])
        from stg_financial_statement_layout l
        where [l.pnl_level_1, l.pnl_level_2, l.pnl_level_3]
                is not distinct from [v.pnl_level_1, v.pnl_level_2, v.pnl_level_3]
            and coalesce(l.pnl_level_00, l.pnl_level_0, l.pnl_level_1, l.pnl_level_2, l.pnl_level_3)
                is not null
    ) as layout_paths,
    pnl_structure_id, pnl_level_00, pnl_level_0, plan_rows, plan_total
from (
    select
        pnl_level_1, pnl_level_2, pnl_level_3, pnl_structure_id, count(*) as plan_rows,
        total(plan_amount) as plan_total
    from resolved_plan_values
    group by all
) v
left join dim_pnl_structure using (pnl_structure_id)
