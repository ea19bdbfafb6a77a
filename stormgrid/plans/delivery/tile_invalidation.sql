-- uses: outages_public, updated_outages_public, public_layer_changes
with both_layers as (
    select outage_id, lon, lat, false as is_new from outages_public
    union all
    select outage_id, lon, lat, true from updated_outages_public
),
placed as (
    select
        *,
        outage_id in (select outage_id from public_layer_changes) as changed,
        radians(least(85.0511, greatest(-85.0511, lat))) as p,
        (lon + 180) / 360 * 2 ** zoom as u,
        (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2 * 2 ** zoom as v
    from (select *, unnest(range(7, 17))::int as zoom from both_layers)
)
select
    zoom,
    least(2 ** zoom - 1, greatest(0, floor(u)))::int as tile_x,
    least(2 ** zoom - 1, greatest(0, floor(v)))::int as tile_y,
    count(distinct outage_id) filter (changed) as changed_outages,
    not bool_or(is_new) as now_empty
from placed
group by all
having changed_outages > 0
