select layer, count(*) as requests, count(distinct viewer_id) as viewers,
       min(requested_at) as first_asked, max(requested_at) as last_asked
from (select distinct request_id, requested_at, viewer_id, layer from map_requests)
where layer not in ('outages_public', 'feeders_public')
group by layer
