-- A span from vertex lo to vertex hi is split at its farthest inner vertex, unless its shortcut
-- is close enough and crosses nothing. The ends of all spans are the vertices that stay.
with recursive spans(feeder_id, lo, hi) as (
    select feeder_id, 1::bigint, len(geom) from feeders
    union all
    select feeder_id, unnest([lo, farthest]), unnest([farthest, hi])
    from (
        select
            feeder_id, lo, hi,
            b.x - a.x as dx,
            b.y - a.y as dy,
            if(a = b, 1, dx * dx + dy * dy) as squared,
            [{x: p.x - a.x, y: p.y - a.y} for p in geom[lo + 1 : hi - 1]] as offsets,
            [
                {x: p.x, y: p.y, t: least(1, greatest(0, (p.x * dx + p.y * dy) / squared))}
                for p in offsets
            ] as projected,
            [sqrt((p.x - p.t * dx) ** 2 + (p.y - p.t * dy) ** 2) for p in projected] as distances,
            lo + list_position(distances, list_max(distances)) as farthest,
            [{c: geom[i], d: geom[i + 1]} for i in range(1, len(geom)) if i < lo or i >= hi] as others,
            [
                s for s in others
                if sign(dx * (s.c.y - a.y) - dy * (s.c.x - a.x))
                    * sign(dx * (s.d.y - a.y) - dy * (s.d.x - a.x)) < 0
                and sign((s.d.x - s.c.x) * (a.y - s.c.y) - (s.d.y - s.c.y) * (a.x - s.c.x))
                    * sign((s.d.x - s.c.x) * (b.y - s.c.y) - (s.d.y - s.c.y) * (b.x - s.c.x)) < 0
            ] as crossed
        from (select *, geom[lo] as a, geom[hi] as b from spans join feeders using (feeder_id))
        where hi - lo > 1
    )
    where list_max(distances) > 2e-4 or len(crossed) > 0
),
kept as (
    select feeder_id, list_sort(list_distinct(list(lo) || list(hi))) as places
    from spans
    group by feeder_id
)
select
    feeder_id,
    voltage_class,
    case
        when customers_served < 500 then 'under_500'
        when customers_served < 1500 then '500_1500'
        else 'over_1500'
    end as customers_band,
    last_edited,
    list_select(feeders.geom, places) as geom
from feeders join kept using (feeder_id)
