select
    row_number() over (
        order by pnl_level_00, pnl_level_0, pnl_level_1, pnl_level_2, pnl_level_3
    ) as pnl_structure_id,
    *
from (
    select pnl_level_00, pnl_level_0, pnl_level_1, pnl_level_2, pnl_level_3
    from stg_financial_statement_layout
    union
    select null, null, *
    from (
        select pnl_level_1, pnl_level_2, pnl_level_3 from stg_plan_values
        except
        select pnl_level_1, pnl_level_2, pnl_level_3 from stg_financial_statement_layout
    )
)
where coalesce(pnl_level_00, pnl_level_0, pnl_level_1, pnl_level_2, pnl_level_3) is not null
