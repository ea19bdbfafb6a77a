-- The feeder tiles without their pieces: every segment is clipped to every tile of its box.
-- uses: feeders_public
with vertices as (
    select
        *,
        radians(least(85.0511, greatest(-85.0511, vertex.y))) as p,
        (vertex.x + 180) / 360 * 2 ** zoom as u,
        (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2 * 2 ** zoom as v
    from (select feeder_id, unnest(geom) as vertex, generate_subscripts(geom, 1) as place from feeders_public),
        range(7, 17) as zooms(zoom)
),
segments as (
    select feeder_id, zoom, u, v, lead(u) over line as u2, lead(v) over line as v2
    from vertices
    window line as (partition by feeder_id, zoom order by place)
    qualify u2 != u or v2 != v
),
clipped as (
    select
        *,
        (tile_x - u) / nullif(u2 - u, 0) as west, (tile_x + 1 - u) / nullif(u2 - u, 0) as east,
        (tile_y - v) / nullif(v2 - v, 0) as north, (tile_y + 1 - v) / nullif(v2 - v, 0) as south,
        least(1, greatest(west, east), greatest(north, south))
        - greatest(0, least(west, east), least(north, south)) as share
    from segments,
        unnest(generate_series(floor(least(u, u2))::int, floor(greatest(u, u2))::int)) as xs(tile_x),
        unnest(generate_series(floor(least(v, v2))::int, floor(greatest(v, v2))::int)) as ys(tile_y)
)
select
    zoom::int as zoom, tile_x::int as tile_x, tile_y::int as tile_y,
    feeder_id, voltage_class, customers_band, last_edited,
    sum(share * sqrt((u2 - u) ** 2 + (v2 - v) ** 2) * 4096) as clipped_length
from clipped join feeders_public using (feeder_id)
where share > 0 and least(tile_x, tile_y) >= 0 and greatest(tile_x, tile_y) < 2 ** zoom
group by all
