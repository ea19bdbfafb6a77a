-- uses: finished_outages
with lost as (
    select
        substation_id,
        feeder_id,
        count(*) as outages,
        count(*) - count(customers_affected) as n_missing,
        coalesce(sum(customers_affected * (micros // 1000000)), 0)::bigint as customer_seconds
    from finished_outages join feeders using (feeder_id)
    where substation_id is not null
    group by all
)
select
    substation_id,
    (row_number() over (partition by substation_id order by customer_seconds desc, feeder_id))::int
        as place,
    * exclude (substation_id)
from lost
qualify place <= 3
