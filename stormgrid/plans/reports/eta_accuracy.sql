-- uses: finished_outages
select
    cause_category,
    case
        when customers_affected >= 250 then 'High'
        when customers_affected >= 50 then 'Medium'
        else 'Low'
    end as severity,
    count(*) as outages,
    count(*) - count(missed_by) as n_missing,
    count(*) filter (missed_by > 0) as n_late,
    avg(missed_by) as mean_error,
    avg(abs(missed_by)) as mean_abs_error
from (select *, (epoch_us(restored_at) - epoch_us(est_restoration)) / 6e7 as missed_by from finished_outages)
group by all
