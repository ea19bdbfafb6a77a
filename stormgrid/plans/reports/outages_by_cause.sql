select
    cause_category,
    count(*) as active_outages,
    (row_number() over (order by count(*) desc, cause_category nulls last))::int as place
from outages
where status = 'active'
group by cause_category
