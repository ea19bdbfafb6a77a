select
    outage_id, cause_category, customers_affected, crew_notes,
    case
        when customers_affected >= 250 then 'High'
        when customers_affected >= 50 then 'Medium'
        else 'Low'
    end as severity,
    round((epoch_us(est_restoration) - epoch_us(timestamp '2024-01-31')) / 6e7)::int as eta_minutes,
    if(eta_minutes < 0, 1, 0) as overdue
from outages
where status = 'active'
