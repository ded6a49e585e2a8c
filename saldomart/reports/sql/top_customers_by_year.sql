with sales as (
    select posting_year, customer_no, total(sales_lcy) as net_sales
    from party_entries
    where customer_no is not null
    group by all
)
select
    s.posting_year,
    row_number() over (partition by s.posting_year order by s.net_sales desc, s.customer_no)::int
        as sales_rank,
    s.customer_no, customer_name, s.net_sales,
    s.net_sales::double / nullif(sum(s.net_sales) over (partition by s.posting_year), 0)::double
        as sales_share,
    p.net_sales as prior_year_sales
from sales s
left join dim_customer using (customer_no)
left join sales p on p.customer_no = s.customer_no and p.posting_year = s.posting_year - 1
qualify sales_rank <= 20
