with successes as (
    select distinct source, finished_at from sync_log where status = 'ok' and finished_at is not null
)
select
    source,
    finished_at as last_success,
    finished_at + if(contains(source, '/feeders/'), interval 48 hours, interval 30 minutes) as stale_from,
    lead(finished_at) over (partition by source order by finished_at) as stale_until
from successes
qualify coalesce(stale_until, timestamptz '2024-01-31 00:00:00Z') > stale_from
