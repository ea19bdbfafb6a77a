select
    service_point_id, device_id, feeder_id,
    [d.geom, s.geom] as geom,
    sqrt((d.geom.x - s.geom.x) ** 2 + (d.geom.y - s.geom.y) ** 2) as length
from service_points as s join devices as d using (device_id)
