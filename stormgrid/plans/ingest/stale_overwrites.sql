-- uses: judged_updates
with applied as (
    select * from judged_updates where flaw is null
    qualify row_number() over (partition by outage_id order by update_id desc) = 1
),
newest as (
    select * from judged_updates where flaw is null and edited_at is not null
    qualify row_number() over (partition by outage_id order by edited_at desc, update_id desc) = 1
)
select
    outage_id,
    applied.update_id as applied_update_id,
    newest.update_id as newest_update_id,
    (epoch_us(newest.edited_at) - epoch_us(applied.edited_at)) // 1000000 as seconds_behind,
    applied.status as applied_status,
    newest.status as newest_status,
    applied.status = 'active' and newest.status != 'active' as wrongly_active
from applied join newest using (outage_id)
where applied.edited_at < newest.edited_at
