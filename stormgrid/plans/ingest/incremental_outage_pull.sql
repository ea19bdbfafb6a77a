select
    outage_id, update_id, edited_at, feeder_id, status, cause_category, crew_notes, started_at,
    est_restoration, customers_affected, lon, lat,
    count(*) over (partition by outage_id) as edits,
    max(edited_at) over () as next_mark
from (select distinct * from outage_updates)
where outage_id is not null and edited_at >= timestamptz '2024-02-01 00:00:00Z'
qualify row_number() over (partition by outage_id order by edited_at desc, update_id desc) = 1
