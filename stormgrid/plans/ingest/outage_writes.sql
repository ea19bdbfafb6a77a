-- The stored outages, then the accepted messages, numbered in the order in which they apply.
-- uses: judged_updates
select * exclude (geom), geom.x as lon, geom.y as lat, 0 as step from outages
union all by name
select *, row_number() over (order by update_id) as step from judged_updates where reason is null
