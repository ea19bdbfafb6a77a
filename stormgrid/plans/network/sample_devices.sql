select
    device_id,
    (row_number() over (order by md5('42:' || device_id), device_id))::int as draw,
    feeder_id, device_type, geom.x as lon, geom.y as lat
from devices
qualify draw <= 120
