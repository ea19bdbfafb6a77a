-- uses: tile_requests
with served as (
    select *, row_number() over (
        partition by layer, zoom, tile_x, tile_y, floor(epoch_us(requested_at) / 3e8)
        order by requested_at
    ) = 1 as missed
    from tile_requests
)
select
    layer,
    to_timestamp(floor(epoch_us(requested_at) / 36e8) * 3600) as hour_start,
    count(*) as requests,
    count(*) filter (missed) as misses,
    count(*) filter (not missed) / count(*) as hit_rate
from served
group by all
