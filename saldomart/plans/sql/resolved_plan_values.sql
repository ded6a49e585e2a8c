select
    v.*,
    (
        select min(pnl_structure_id)
        from dim_pnl_structure p
        where [p.pnl_level_1, p.pnl_level_2, p.pnl_level_3]
            is not distinct from [v.pnl_level_1, v.pnl_level_2, v.pnl_level_3]
    ) as pnl_structure_id
from stg_plan_values v
