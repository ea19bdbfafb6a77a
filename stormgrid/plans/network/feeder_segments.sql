-- Every segment of every feeder: where it starts, its extent and its length.
select
    feeder_id, place,
    geom[place] as start,
    geom[place + 1].x - geom[place].x as dx,
    geom[place + 1].y - geom[place].y as dy,
    sqrt(dx * dx + dy * dy) as length
from (select feeder_id, geom, unnest(range(1, len(geom))) as place from feeders)
