with notices as (
    select outage_id, min(received_at) as noticed_at
    from outage_updates
    where lower(status) = 'restored'
    group by outage_id
),
marked as (
    select *, status = 'active' and noticed_at is not null as changed
    from outages left join notices using (outage_id)
)
select
    outage_id, feeder_id, if(changed, 'restored', status) as status, cause_category, crew_notes,
    started_at, est_restoration, if(changed, noticed_at, restored_at) as restored_at,
    customers_affected, geom.x as lon, geom.y as lat, changed
from marked
