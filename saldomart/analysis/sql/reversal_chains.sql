with recursive links as (
    select child.entry_no, parent.entry_no as parent_no
    from first_gl_entries child
    join first_gl_entries parent on parent.entry_no = child.reversed_entry_no
    where parent.entry_no < child.entry_no
),
members as (
    select distinct parent_no as entry_no, parent_no as root_entry_no, 0 as depth
    from links
    where parent_no not in (select entry_no from links)
    union all
    select links.entry_no, root_entry_no, depth + 1
    from members join links on parent_no = members.entry_no
)
select
    entry_no, root_entry_no, depth, count(*) over chain as chain_size,
    coalesce(sum(amount) over chain, 0)::decimal(28, 2) as chain_amount
from members
join first_gl_entries using (entry_no)
window chain as (partition by root_entry_no)
