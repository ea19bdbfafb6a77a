-- uses: outages_public, updated_outages_public
select
    outage_id,
    if(outage_id in (select outage_id from outages_public), 'update', 'insert') as change,
    * exclude (outage_id)
from (from updated_outages_public except from outages_public)
union all
select outage_id, 'delete', * exclude (outage_id)
from outages_public anti join updated_outages_public using (outage_id)
