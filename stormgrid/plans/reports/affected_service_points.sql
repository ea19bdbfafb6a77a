select
    service_point_id, account_number, customer_name, feeder_id,
    count(*) as active_outages,
    min(started_at) as out_since,
    if(count(outages.est_restoration) = count(*), max(outages.est_restoration), null) as est_restoration
from service_points join devices using (device_id) join outages using (feeder_id)
where status = 'active'
group by service_point_id, account_number, customer_name, feeder_id
