-- Every feeder takes over the least label among those it joins until nothing changes.
with recursive vertices as (select feeder_id, unnest(geom, recursive := true) from feeders),
joins as (
    select distinct here.feeder_id as one, there.feeder_id as other
    from vertices as here join vertices as there using (x, y)
),
labels(feeder_id, group_id) using key (feeder_id) as (
    select feeder_id, feeder_id from feeders
    union all
    select known.feeder_id, min(changed.group_id)
    from labels as changed
    join joins on one = changed.feeder_id
    join recurring.labels as known on other = known.feeder_id
    where changed.group_id < known.group_id
    group by known.feeder_id
)
select
    feeder_id,
    group_id,
    count(*) over (partition by group_id) as group_feeders,
    count(distinct substation_id) over (partition by group_id) as group_substations
from feeders join labels using (feeder_id)
