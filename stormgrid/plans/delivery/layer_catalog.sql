-- uses: feature_boxes
select
    layer,
    layer like '%public' as is_public,
    if(layer like 'feeders%', 'LineString', 'Point') as geometry_type,
    4326 as srid,
    count(feature_id) as features,
    min(xmin) as xmin, min(ymin) as ymin, max(xmax) as xmax, max(ymax) as ymax
from unnest([
    'substations', 'feeders', 'devices', 'service_points', 'outages', 'outages_public', 'feeders_public'
]) as layers(layer)
left join feature_boxes using (layer)
group by layer
