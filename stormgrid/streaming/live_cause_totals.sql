with newest as (
    select * from outage_updates
    where outage_id is not null
    qualify row_number() over (partition by outage_id order by update_id desc) = 1
)
select
    cause_category,
    count(*) as active_outages,
    coalesce(sum(customers_affected), 0)::bigint as customers,
    max(customers_affected) as largest_outage,
    count(*) - count(customers_affected) as n_missing
from newest
where coalesce(lower(status), '') in ('', 'active')
group by cause_category
