with numbered as (select *, row_number() over (order by outage_id) - 1 as number from outages)
select
    outage_id, number - number % 1000 as result_offset, (number % 1000)::int as pos, feeder_id,
    status, cause_category, started_at, est_restoration, restored_at, customers_affected,
    geom.x as lon, geom.y as lat
from numbered
