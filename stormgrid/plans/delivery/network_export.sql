-- uses: stored_features
with properties as (
    select
        'substations' as layer, substation_id as feature_id, name, voltage_class,
        'name,substation_id,voltage_class' as property_names
    from substations
    union all by name
    select
        'feeders' as layer, feeder_id as feature_id, substation_id as parent_id,
        voltage_class, phase, customers_served,
        'customers_served,feeder_id,phase,substation_id,voltage_class' as property_names
    from feeders
    union all by name
    select
        'devices' as layer, device_id as feature_id, feeder_id as parent_id, device_type,
        'device_id,device_type,feeder_id' as property_names
    from devices
    union all by name
    select
        'service_points' as layer, service_point_id as feature_id, device_id as parent_id,
        account_number, customer_name,
        'account_number,customer_name,device_id,service_point_id' as property_names
    from service_points
)
select
    layer, feature_id, parent_id, property_names, name, voltage_class, phase, customers_served,
    device_type, account_number, customer_name,
    if(layer = 'feeders', 'LineString', 'Point') as geometry_type,
    [{x: round(p.x, 9), y: round(p.y, 9)} for p in stored_features.vertices] as vertices
from properties join stored_features using (layer, feature_id)
