select
    project_no, project_name, status, count(source_entry_no) as entry_count,
    total(if(pnl_level_0 = 'A. Revenue', -amount, 0)) as revenue,
    total(if(pnl_level_0 = 'A. Revenue', 0, -amount)) as costs, total(-amount) as result_amount,
    result_amount::double / nullif(revenue, 0)::double as margin,
    count(*) filter (posting_date < starting_date or posting_date > ending_date) as outside_term
from dim_project
left join pnl_entries using (project_no)
group by project_no, project_name, status
