-- The polls that a sync applies, each kind judged against the given tables.
-- uses: feed_poll_outcomes, outage_feed_mapping, feeder_feed_mapping
select kind, poll_id from feed_poll_outcomes where outcome = 'complete'
except
select 'outage', poll_id
from outage_feed_mapping
where fault is not null or (
    outage_id not in (select outage_id from outages)
    and feeder_id is not null
    and feeder_id not in (select feeder_id from feeders)
)
except
select 'feeder', poll_id
from feeder_feed_mapping
where fault is not null
    or (substation_id is not null and substation_id not in (select substation_id from substations))
