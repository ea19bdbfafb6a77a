select
    source,
    count(*) as runs,
    count(*) filter (status like 'error%') as failed_runs,
    arg_max(status, run_id) as latest_status,
    max(finished_at) filter (status = 'ok') as last_success,
    floor((epoch_us(timestamp '2024-01-31') - epoch_us(last_success)) / 1e6)::bigint as age_seconds,
    age_seconds is null or age_seconds > if(contains(source, '/feeders/'), 172800, 1800) as stale,
    stale or latest_status like 'error%' as alert
from sync_log
group by source
