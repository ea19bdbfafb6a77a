-- uses: tile_requests
select
    layer, zoom, tile_x, tile_y,
    count(*) as requests,
    (select count(*) from tile_requests) as total_requests
from tile_requests
group by layer, zoom, tile_x, tile_y
having count(*) * 500 >= (select count(*) from tile_requests)
