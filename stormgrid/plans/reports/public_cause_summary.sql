-- uses: outages_public
select
    cause_category,
    count(*) as outages,
    count(*) filter (customers_band = 'under_50') as n_under_50,
    count(*) filter (customers_band = '50_250') as n_50_250,
    count(*) filter (customers_band = 'over_250') as n_over_250,
    count(*) - count(est_restoration) as assessing,
    min(started_at) as earliest_start
from outages_public
group by cause_category
