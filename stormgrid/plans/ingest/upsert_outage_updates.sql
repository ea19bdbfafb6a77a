-- uses: outage_writes
select
    outage_id,
    first(feeder_id order by step) as feeder_id,
    last(status order by step) as status,
    last(cause_category order by step) as cause_category,
    last(crew_notes order by step) as crew_notes,
    first(started_at order by step) as started_at,
    last(est_restoration order by step) as est_restoration,
    first(restored_at order by step) as restored_at,
    last(customers_affected order by step) as customers_affected,
    last(lon order by step) as lon,
    last(lat order by step) as lat
from outage_writes
group by outage_id
