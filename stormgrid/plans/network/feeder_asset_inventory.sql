-- uses: feeder_segments
with lengths as (select feeder_id, sum(length order by place) as line_length from feeder_segments group by all)
select
    feeder_id, substation_id, customers_served, line_length,
    count(distinct device_id) as devices,
    count(distinct device_id) filter (device_type = 'transformer') as transformers,
    count(*) filter (device_type = 'transformer' and service_point_id is null) as idle_transformers,
    count(service_point_id) as service_points,
    count(distinct account_number) as accounts
from feeders
join lengths using (feeder_id)
left join devices using (feeder_id)
left join service_points using (device_id)
group by all
