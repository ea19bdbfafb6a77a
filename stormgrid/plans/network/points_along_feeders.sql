-- uses: feeder_segments
with walked as (
    select
        *,
        sum(length) over (partition by feeder_id order by place) as reached,
        sum(length) over (partition by feeder_id) as whole
    from feeder_segments
),
stops as (
    select *, coalesce((whole * k / 6 - (reached - length)) / nullif(length, 0), 0) as share
    from (select *, unnest(range(1, 6))::int as k from walked)
    where reached >= whole * k / 6
    qualify row_number() over (partition by feeder_id, k order by place) = 1
)
select
    feeder_id, k, feeder_id || '-P' || k as device_id,
    start.x + share * dx as lon,
    start.y + share * dy as lat
from stops
