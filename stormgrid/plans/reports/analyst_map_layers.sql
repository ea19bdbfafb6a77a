select
    'outages' as layer, outage_id as feature_id, voltage_class, customers_affected,
    1 + 5 * sqrt(coalesce(
        (customers_affected::bigint - min(customers_affected) over ())
        / nullif(max(customers_affected::bigint) over () - min(customers_affected) over (), 0),
        0.5
    )) as marker_size,
    [outages.geom] as vertices
from outages join feeders using (feeder_id)
where status = 'active' and customers_affected is not null
union all
select 'feeders', feeder_id, voltage_class, null, null, geom from feeders
