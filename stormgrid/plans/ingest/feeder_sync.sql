-- uses: saved_pages, accepted_polls, feeder_feed_mapping
with writes as (
    select *, 0 as step from feeders
    union all by name
    select
        mapped.*,
        fetched_at as last_edited,
        row_number() over (order by poll_id, result_offset, pos) as step
    from feeder_feed_mapping as mapped
    join saved_pages using (poll_id, result_offset)
    join accepted_polls using (kind, poll_id)
    where kind = 'feeder'
)
select
    feeder_id,
    last(substation_id order by step) filter (substation_id is not null) as substation_id,
    last(voltage_class order by step) filter (voltage_class is not null) as voltage_class,
    last(phase order by step) filter (phase is not null) as phase,
    last(customers_served order by step) filter (customers_served is not null) as customers_served,
    last(last_edited order by step) as last_edited,
    last(geom order by step) as geom
from writes
group by feeder_id
