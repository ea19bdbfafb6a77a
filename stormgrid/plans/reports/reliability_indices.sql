-- uses: finished_outages
with months as (
    select
        voltage_class,
        date_trunc('month', started_at at time zone 'UTC')::date as month_start,
        count(*) as outages,
        count(*) - count(customers_affected) as n_missing,
        coalesce(sum(customers_affected), 0)::bigint as interruptions,
        coalesce(sum(customers_affected::hugeint * micros), 0)::double / 6e7 as customer_minutes
    from finished_outages join feeders using (feeder_id)
    group by all
),
served as (
    select *, (
        select coalesce(sum(customers_served), 0)::bigint from feeders
        where feeders.voltage_class is not distinct from months.voltage_class
    ) as customers_served
    from months
)
select
    *,
    interruptions / nullif(customers_served, 0) as saifi,
    customer_minutes / nullif(customers_served, 0) as saidi,
    customer_minutes / nullif(interruptions, 0) as caidi
from served
