with active as (
    select *, coalesce(feeder_id in (select feeder_id from feeders), false) as known
    from outages
    where status = 'active'
)
select
    cause_category,
    count(*) as dashboard_outages,
    coalesce(sum(customers_affected), 0)::bigint as dashboard_customers,
    count(*) filter (known) as analyst_outages,
    coalesce(sum(customers_affected) filter (known), 0)::bigint as analyst_customers,
    count(*) filter (feeder_id is null) as no_feeder,
    count(feeder_id) filter (not known) as unknown_feeder,
    count(*) filter (customers_affected >= 250) as dashboard_high,
    count(*) filter (customers_affected >= 250 or customers_affected is null) as public_over_250
from active
group by cause_category
