select *, if(active_outages = 0, 'No active outages', active_outages::varchar) as active_text,
    format('{:,}', customers_affected) as customers_text
from (
    select
        count(*) as active_outages,
        coalesce(sum(outages.customers_affected), 0)::bigint as customers_affected,
        max(outages.customers_affected) as largest_outage
    from outages
    where status = 'active'
)
