select *
from (
    select 'feeders', feeder_id, 'substations', substation_id
    from feeders anti join substations using (substation_id)
    union all
    select 'devices', device_id, 'feeders', feeder_id from devices anti join feeders using (feeder_id)
    union all
    select 'outages', outage_id, 'feeders', feeder_id from outages anti join feeders using (feeder_id)
    union all
    select 'service_points', service_point_id, 'devices', device_id
    from service_points anti join devices using (device_id)
) as unmatched(child_table, child_id, parent_table, parent_id)
where parent_id is not null
