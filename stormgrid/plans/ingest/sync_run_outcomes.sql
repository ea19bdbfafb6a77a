-- The run log without the wording of its statuses.
-- uses: saved_pages, accepted_polls
select
    kind,
    poll_id,
    arg_min(source, result_offset) as source,
    min(fetched_at) as started_at,
    max(fetched_at) as finished_at,
    count(accepted_polls.poll_id) > 0 as succeeded,
    if(succeeded, sum(len(features)), 0)::int as rows_upserted
from saved_pages left join accepted_polls using (kind, poll_id)
group by kind, poll_id
