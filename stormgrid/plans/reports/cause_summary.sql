select
    cause_category,
    count(*) as n,
    coalesce(sum(customers_affected), 0)::bigint as customers,
    round_even(avg(customers_affected), 0) as mean_customers,
    count(*) - count(customers_affected) as n_missing,
    (row_number() over (order by customers desc, cause_category nulls last))::int as place
from outages join feeders using (feeder_id)
where status = 'active'
group by cause_category
