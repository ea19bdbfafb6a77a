-- The figures that the viewer report estimates.
with requests as (
    select distinct
        request_id,
        viewer_id,
        to_timestamp(floor(epoch_us(requested_at) / 36e8) * 3600) as hour_start,
        to_timestamp(floor(epoch_us(requested_at) / 864e8) * 86400) as day_start
    from map_requests
)
select
    case when hour_start is not null then 'hour' when day_start is not null then 'day' else 'all' end
        as period,
    coalesce(hour_start, day_start) as period_start,
    count(*) as requests,
    count(*) - count(viewer_id) as anonymous,
    count(distinct viewer_id) as viewers
from requests
group by grouping sets ((hour_start), (day_start), ())
