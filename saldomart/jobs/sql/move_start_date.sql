select 'before' as phase, * from history_totals
union all
select 'after', * from {history_totals: start_day=moved_start_day}
