-- The distinct pushed messages as outage rows, with the reason why a merge refuses one.
with checked as (
    select distinct
        * replace (
            coalesce(lower(nullif(status, '')), 'active') as status,
            coalesce(started_at, received_at) as started_at
        ),
        case
            when outage_id is null then 'no_id'
            when lon is null or lat is null then 'no_position'
        end as flaw,
        feeder_id is null or feeder_id in (select feeder_id from feeders) as feeder_fits
    from outage_updates
)
select *, case
    when flaw is not null then flaw
    when outage_id not in (select outage_id from outages)
        and not bool_or(flaw is null and feeder_fits) over (partition by outage_id order by update_id)
        then 'unknown_feeder'
end as reason
from checked
