select
    voltage_class,
    count(*) as active_outages,
    coalesce(sum(customers_affected), 0)::bigint as customers_out
from outages join feeders using (feeder_id)
where status = 'active'
group by voltage_class
