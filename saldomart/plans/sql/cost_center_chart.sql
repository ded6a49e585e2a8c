select cost_center_code, cost_center_name, totaling
from (
    select distinct on (cost_center_code) *
    from stg_cost_centers
    order by cost_center_code, cost_center_name, row_no
)
full join (
    select distinct member_no as cost_center_code from member_uses where member_kind = 'cost_center'
) using (cost_center_code)
where cost_center_code is not null
