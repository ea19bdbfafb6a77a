-- uses: outages_public
with placed as (
    select
        *,
        radians(least(85.0511, greatest(-85.0511, lat))) as p,
        (lon + 180) / 360 * 2 ** zoom as u,
        (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2 * 2 ** zoom as v,
        least(2 ** zoom - 1, greatest(0, floor(u)))::int as tile_x,
        least(2 ** zoom - 1, greatest(0, floor(v)))::int as tile_y
    from (select *, unnest(range(7, 17))::int as zoom from outages_public)
)
select
    zoom, outage_id, tile_x, tile_y,
    floor((u - tile_x) * 4096 + 0.5)::int as px,
    floor((v - tile_y) * 4096 + 0.5)::int as py,
    status, cause_category, started_at, est_restoration, customers_band
from placed
