with recursive terms as (
    select code, as_text(piece) as term, strpos(term, '..') as dots
    from (
        select cost_center_code as code, unnest(string_split(totaling, '|')) as piece
        from cost_center_chart
    )
),
named as (
    select code, cost_center_code as target
    from terms
    join cost_center_chart on if(
        dots = 0, cost_center_code = term,
        cost_center_code between term[:dots - 1] and term[dots + 2:]
    )
),
reach as (
    select code, target from named
    union
    select reach.code, named.target from reach join named on named.code = reach.target
),
covered as (
    select code, target, amount
    from reach
    join cost_center_chart chart on chart.cost_center_code = target and totaling is null
    left join pnl_entries using (cost_center_code)
)
select
    cost_center_code, cost_center_name, count(distinct target) as member_count,
    total(amount) as cost_amount
from cost_center_chart
left join covered on code = cost_center_code
where totaling is not null
group by all
