-- uses: ops_outages
select
    outage_id,
    row_number() over (order by customers_affected desc nulls last, outage_id) as place,
    concat(outage_id, ' — ', cause_category) as title,
    concat(
        crew_notes, chr(10), 'Customers affected: ', customers_affected, '   ETA: ', eta_minutes, ' min'
    ) as body,
    severity || if(overdue = 1, ' (overdue)', '') as sev_label,
    case
        when overdue = 1 then '#A32D2D'
        when severity = 'High' then '#D85A30'
        when severity = 'Medium' then '#BA7517'
        else '#5F5E5A'
    end as sev_color
from ops_outages
