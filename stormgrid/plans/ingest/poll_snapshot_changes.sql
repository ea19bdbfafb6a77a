-- uses: feed_poll_outcomes, outage_feed_mapping
with steps as (
    select poll_id, source, lag(poll_id) over (partition by source order by poll_id) as previous_poll_id
    from feed_poll_outcomes
    where kind = 'outage' and outcome = 'complete'
    qualify previous_poll_id is not null
),
snapshots as (
    select
        poll_id as taken_in, outage_id, status,
        row(status, cause_category, crew_notes, est_restoration, customers_affected, lon, lat) as state
    from outage_feed_mapping
    where fault is null
    qualify row_number() over (partition by poll_id, outage_id order by result_offset desc, pos desc) = 1
),
earlier as (select * from steps join snapshots on taken_in = previous_poll_id),
later as (select * from steps join snapshots on taken_in = poll_id)
select
    poll_id, outage_id, source, previous_poll_id,
    case
        when earlier.taken_in is null then 'added'
        when later.taken_in is null then 'dropped'
        else 'changed'
    end as change,
    earlier.status as old_status,
    later.status as new_status
from earlier full join later using (poll_id, outage_id, source, previous_poll_id)
where earlier.state is distinct from later.state
