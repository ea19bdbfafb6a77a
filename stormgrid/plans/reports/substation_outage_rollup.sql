select
    case grouping(substation_id, feeder_id) when 0 then 'feeder' when 1 then 'substation' else 'total' end
        as tier,
    substation_id,
    feeder_id,
    count(*) as active_outages,
    coalesce(sum(customers_affected), 0)::bigint as customers_out,
    count(*) - count(customers_affected) as n_missing,
    count(*) filter (est_restoration <= timestamptz '2024-01-30 23:59:30Z') as overdue
from outages join feeders using (feeder_id)
where status = 'active'
group by rollup (substation_id, feeder_id)
