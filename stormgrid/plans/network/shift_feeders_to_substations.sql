select
    feeder_id,
    coalesce(s.geom.x - f.geom[1].x, 0) as dx,
    coalesce(s.geom.y - f.geom[1].y, 0) as dy,
    [{x: p.x + dx, y: p.y + dy} for p in f.geom] as geom
from feeders as f left join substations as s using (substation_id)
