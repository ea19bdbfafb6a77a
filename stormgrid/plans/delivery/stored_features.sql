-- Every row of the five stored layers, with its vertices.
select 'substations' as layer, substation_id as feature_id, [geom] as vertices from substations
union all
select 'feeders', feeder_id, geom from feeders
union all
select 'devices', device_id, [geom] from devices
union all
select 'service_points', service_point_id, [geom] from service_points
union all
select 'outages', outage_id, [geom] from outages
