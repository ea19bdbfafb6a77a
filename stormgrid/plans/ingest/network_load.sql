-- uses: rejected_network_rows
with sizes as (
    select 'substations' as layer, count(*) as rows_read from substations
    union all select 'feeders', count(*) from feeders
    union all select 'devices', count(*) from devices
    union all select 'service_points', count(*) from service_points
    union all select 'outages', count(*) from outages
)
select
    layer,
    rows_read,
    rows_read - count(reason) as rows_loaded,
    count(*) filter (reason = 'unknown_parent') as unknown_parent,
    count(*) filter (reason = 'rejected_parent') as rejected_parent
from sizes left join rejected_network_rows using (layer)
group by layer, rows_read
