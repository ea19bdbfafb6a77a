-- Every row of the two public layers, with its vertices.
-- uses: outages_public, feeders_public
select 'outages_public' as layer, outage_id as feature_id, *, [{x: lon, y: lat}] as vertices
from outages_public
union all by name
select 'feeders_public' as layer, feeder_id as feature_id, *, geom as vertices from feeders_public
