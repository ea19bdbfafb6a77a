with near as (
    select
        outage_id, device_id, d.feeder_id as device_feeder_id,
        sqrt((o.geom.x - d.geom.x) ** 2 + (o.geom.y - d.geom.y) ** 2) as distance
    from outages as o
    join devices as d on d.geom.x between o.geom.x - 0.006 and o.geom.x + 0.006
    where distance <= 5e-3
    qualify row_number() over (partition by outage_id order by distance, device_id) = 1
)
select
    outage_id, device_id, device_feeder_id, distance,
    coalesce(feeder_id = device_feeder_id, false) as same_feeder
from outages left join near using (outage_id)
