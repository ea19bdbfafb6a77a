-- uses: outage_tiles, outages_public
select
    zoom, tile_x, tile_y,
    count(*) as outages,
    count(*) filter (tiles.customers_band = 'under_50') as n_under_50,
    count(*) filter (tiles.customers_band = '50_250') as n_50_250,
    count(*) filter (tiles.customers_band = 'over_250') as n_over_250,
    count(distinct (lon, lat)) as grid_nodes,
    min(tiles.started_at) as earliest_start
from outage_tiles as tiles join outages_public using (outage_id)
group by zoom, tile_x, tile_y
