with snapshots as (
    select run_date, row_number() over days as snapshot_no, lead(run_date) over days as next_date
    from (select date '2026-06-30' as run_date union select run_date from complete_runs)
    where run_date >= date '2026-06-30'
    window days as (order by run_date)
),
states as (
    select
        *,
        snapshot_no - row_number() over (
            partition by vendor_no, vendor_name, post_code, phone_no, blocked order by snapshot_no
        ) as stretch
    from (
        (
            select distinct on (vendor_no) *, date '2026-06-30' as run_date
            from stg_vendors
            where vendor_no is not null
            order by vendor_no, vendor_name, row_no
        )
        union all by name select * from run_vendor_cards where run_date > date '2026-06-30'
    )
    join snapshots using (run_date)
)
select
    vendor_no, row_number() over (partition by vendor_no order by min(run_date))::int as version_no,
    min(run_date) as valid_from, arg_max_null(next_date, run_date) as valid_to,
    vendor_name, post_code, phone_no, blocked
from states
group by vendor_no, vendor_name, post_code, phone_no, blocked, stretch
