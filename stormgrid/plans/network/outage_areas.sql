-- Every node takes over the least label among its neighbours until nothing changes.
with recursive active as (
    select
        outage_id,
        round_even(geom.x / 2e-3, 0)::bigint as x,
        round_even(geom.y / 2e-3, 0)::bigint as y
    from outages
    where status = 'active'
),
labels(x, y, area_id) using key (x, y) as (
    select x, y, min(outage_id) from active group by x, y
    union all
    select known.x, known.y, min(changed.area_id)
    from (
        select x + step // 3 - 1 as x, y + step % 3 - 1 as y, area_id
        from (select *, unnest(range(9)) as step from labels)
    ) as changed
    join recurring.labels as known using (x, y)
    where changed.area_id < known.area_id
    group by known.x, known.y
)
select
    outage_id,
    area_id,
    count(*) over (partition by area_id) as area_outages,
    count(distinct (x, y)) over (partition by area_id) as area_nodes
from active join labels using (x, y)
