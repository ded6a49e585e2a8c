with recursive traits as (
    select
        vendor_no, post_code, regexp_replace(phone_no, '\D', '', 'g') as digits,
        lower(regexp_replace(vendor_name, '[\pZ\t-\r\x85]', '', 'g')) as name
    from dim_vendor
),
links as (
    select a.vendor_no as one, b.vendor_no as other
    from traits a join traits b using (digits)
    where length(digits) >= 6
    union
    select a.vendor_no, b.vendor_no from traits a join traits b using (post_code, name)
),
reach as (
    select one, other from links
    union
    select reach.one, links.other from reach join links on links.one = reach.other
)
select
    one as vendor_no, min(other) as group_vendor_no, count(*) as group_size,
    total(owed) as group_open_amount
from reach
left join (
    select vendor_no as other, sum(remaining_amount_lcy) as owed
    from party_entries
    where open
    group by all
) using (other)
group by one
having count(*) > 1
