-- The distinct requests for tiles that exist.
select distinct request_id, requested_at, layer, zoom, tile_x, tile_y
from map_requests
where layer in ('outages_public', 'feeders_public')
    and zoom between 7 and 16
    and tile_x between 0 and 2 ** zoom - 1
    and tile_y between 0 and 2 ** zoom - 1
