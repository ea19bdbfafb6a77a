-- uses: judged_updates
select * exclude (geom), geom.x as lon, geom.y as lat, false as inserted from outages
union all
select
    outage_id, feeder_id, status, cause_category, crew_notes, started_at, est_restoration, null,
    customers_affected, lon, lat, true
from judged_updates anti join outages using (outage_id)
where flaw is null and feeder_fits
qualify row_number() over (partition by outage_id order by update_id) = 1
