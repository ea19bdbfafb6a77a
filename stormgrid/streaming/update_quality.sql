select
    to_timestamp(floor(epoch_us(coalesce(edited_at, received_at)) / 36e8) * 3600) as hour_start,
    count(*) as messages,
    count(*) - count(outage_id) as missing_id,
    count(*) - count(customers_affected) as missing_customers,
    count(*) filter (lon is null or lat is null) as missing_position,
    count(*) filter (epoch_us(received_at) - epoch_us(edited_at) > 6e8) as late,
    missing_customers > messages / 2 as alarm
from (select distinct * from outage_updates)
group by hour_start
