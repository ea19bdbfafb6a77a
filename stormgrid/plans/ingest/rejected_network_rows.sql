with recursive links as (
    select 'substations' as layer, substation_id as feature_id, null as parent_layer, null as parent_id
    from substations
    union all select 'feeders', feeder_id, 'substations', substation_id from feeders
    union all select 'devices', device_id, 'feeders', feeder_id from devices
    union all select 'service_points', service_point_id, 'devices', device_id from service_points
    union all select 'outages', outage_id, 'feeders', feeder_id from outages
),
rejected as (
    select child.layer, child.feature_id, child.parent_id, 'unknown_parent' as reason
    from links as child
    anti join links as parent
        on parent.layer = child.parent_layer and parent.feature_id = child.parent_id
    where child.parent_id is not null
    union all
    select child.layer, child.feature_id, child.parent_id, 'rejected_parent'
    from links as child
    join rejected as parent
        on parent.layer = child.parent_layer and parent.feature_id = child.parent_id
)
select * from rejected
