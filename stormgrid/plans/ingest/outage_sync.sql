-- uses: saved_pages, accepted_polls, outage_feed_mapping
with writes as (
    select * exclude (geom), geom.x as lon, geom.y as lat, 0 as step from outages
    union all by name
    select
        mapped.* replace (coalesce(started_at, fetched_at) as started_at),
        row_number() over (order by poll_id, result_offset, pos) as step
    from outage_feed_mapping as mapped
    join saved_pages using (poll_id, result_offset)
    join accepted_polls using (kind, poll_id)
    where kind = 'outage'
)
select
    outage_id,
    first(feeder_id order by step) as feeder_id,
    last(status order by step) as status,
    last(cause_category order by step) as cause_category,
    last(crew_notes order by step) as crew_notes,
    first(started_at order by step) as started_at,
    last(est_restoration order by step) as est_restoration,
    first(restored_at order by step) as restored_at,
    last(customers_affected order by step) as customers_affected,
    last(lon order by step) as lon,
    last(lat order by step) as lat
from writes
group by outage_id
