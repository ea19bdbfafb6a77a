-- uses: judged_updates
select update_id, received_at, outage_id, feeder_id, reason
from judged_updates
where reason is not null
