-- uses: feed_poll_outcomes, outage_feed_mapping
with carried as (
    select outage_id
    from outage_feed_mapping
    where poll_id in (
        select max(poll_id) from feed_poll_outcomes
        where kind = 'outage' and outcome = 'complete'
        group by source
    )
)
select
    outage_id, feeder_id, started_at, customers_affected,
    floor((epoch_us(timestamp '2024-01-31') - epoch_us(started_at)) / 1e6)::bigint as active_seconds
from outages anti join carried using (outage_id)
where status = 'active'
