select table_name, column_name, as_text(cell) as raw_value, value_kind, count(*) as row_count
from (
    select
        *,
        if(column_name similar to '(posting|due|starting|ending)_date|datum', 'date', 'amount')
            as value_kind
    from (
        select 'gl_entries' as table_name, posting_date, amount from gl_entries
        union all by name
        select 'vendor_ledger' as table_name, columns('_date|amount|_amt') from vendor_ledger
        union all by name
        select 'customer_ledger' as table_name, columns('_date|amount|_amt|sales')
        from customer_ledger
        union all by name
        select 'project_master' as table_name, starting_date, ending_date from project_master
        union all by name
        select 'cost_centers' as table_name, columns('net_change|balance_') from cost_centers
        union all by name select 'cost_plan' as table_name, datum, betrag, amount from cost_plan
    )
    unpivot (cell for column_name in (columns(* exclude (table_name))))
)
where as_text(cell) is not null
    and if(value_kind = 'date', as_date(cell) is null, as_amount(cell) is null)
group by all
