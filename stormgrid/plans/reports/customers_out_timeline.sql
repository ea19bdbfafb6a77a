with hours as (
    select to_timestamp(3600 * unnest(generate_series(
        floor(epoch(min(started_at)) / 3600)::bigint, (epoch(timestamp '2024-01-31') / 3600)::bigint
    ))) as at_hour
    from outages
),
spans as (
    select *, if(status = 'active', timestamptz 'infinity', restored_at) as closed_at
    from outages
    where status in ('active', 'restored')
)
select
    at_hour,
    count(*) as open_outages,
    coalesce(sum(customers_affected), 0)::bigint as customers_out,
    count(*) - count(customers_affected) as n_missing
from hours join spans on started_at <= at_hour and closed_at > at_hour
group by at_hour
