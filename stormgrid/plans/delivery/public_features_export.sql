-- uses: public_features
select
    layer,
    feature_id,
    if(
        layer = 'outages_public',
        'cause_category,customers_band,est_restoration,outage_id,started_at,status',
        'customers_band,feeder_id,last_edited,voltage_class'
    ) as property_names,
    status, cause_category, started_at, est_restoration, voltage_class, last_edited, customers_band,
    if(layer = 'outages_public', 'Point', 'LineString') as geometry_type,
    [{x: round(p.x, 9), y: round(p.y, 9)} for p in public_features.vertices] as vertices
from public_features
