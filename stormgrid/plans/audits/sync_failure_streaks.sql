with failures as (select * from sync_log where status like 'error%'),
successes as (select * from sync_log where status = 'ok')
select
    min(failures.run_id) as first_run_id,
    failures.source,
    arg_min(failures.started_at, failures.run_id) as began_at,
    arg_min(failures.status, failures.run_id) as first_error,
    count(*) as failed_runs,
    successes.run_id as recovery_run_id,
    successes.finished_at as recovered_at
from failures
asof left join successes on failures.source = successes.source and failures.run_id < successes.run_id
group by failures.source, successes.run_id, successes.finished_at
