-- uses: stored_features
with angles as (
    select *, [
        {x: radians(p.x), y: radians(least(85.0511, greatest(-85.0511, p.y)))} for p in vertices
    ] as in_radians
    from stored_features
    where layer != 'outages'
)
select
    layer,
    feature_id,
    if(layer = 'feeders', 'LineString', 'Point') as geometry_type,
    3857 as srid,
    [{x: 6378137 * p.x, y: 6378137 * ln(tan(p.y) + 1 / cos(p.y))} for p in in_radians] as vertices
from angles
