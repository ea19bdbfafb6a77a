-- uses: feeder_segments
with assets as (
    select 'devices' as layer, device_id as feature_id, feeder_id, geom from devices
    union all
    select 'outages', outage_id, feeder_id, geom from outages
),
projected as (
    select
        *,
        geom.x - start.x as px,
        geom.y - start.y as py,
        if(length = 0, 0, least(1, greatest(0, (px * dx + py * dy) / (dx * dx + dy * dy)))) as t
    from assets join feeder_segments using (feeder_id)
)
select layer, feature_id, feeder_id, min(sqrt((px - t * dx) ** 2 + (py - t * dy) ** 2)) as distance
from projected
group by all
having distance > 1e-3
