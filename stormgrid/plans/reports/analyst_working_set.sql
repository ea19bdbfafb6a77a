select
    outage_id, status, cause_category, customers_affected, started_at, voltage_class,
    outages.geom.x as lon, outages.geom.y as lat
from outages join feeders using (feeder_id)
