select
    outage_id, status, cause_category, started_at, est_restoration,
    case
        when customers_affected < 50 then 'under_50'
        when customers_affected < 250 then '50_250'
        else 'over_250'
    end as customers_band,
    round_even(geom.x / 2e-3, 0) * 2e-3 + 0 as lon,
    round_even(geom.y / 2e-3, 0) * 2e-3 + 0 as lat
from outages
where status = 'active'
