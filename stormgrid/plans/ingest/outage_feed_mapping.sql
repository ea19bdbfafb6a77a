-- uses: saved_features, feed_field_values
with mapped as (
    select
        poll_id, result_offset, pos,
        max(text) filter (field = 'outage_id') as outage_id,
        max(text) filter (field = 'feeder_id') as feeder_id,
        max(lower(text)) filter (field = 'status') as status,
        max(text) filter (field = 'cause_category') as cause_category,
        max(text) filter (field = 'crew_notes') as crew_notes,
        max(instant) filter (field = 'started_at') as started_at,
        max(instant) filter (field = 'est_restoration') as est_restoration,
        max(count) filter (field = 'customers_affected') as customers_affected,
        bool_or(field = 'customers_affected' and text is not null and count is null) as bad_count,
        bool_or(field in ('started_at', 'est_restoration') and text is not null and instant is null)
            as bad_time
    from feed_field_values
    where kind = 'outage'
    group by poll_id, result_offset, pos
),
points as (
    select
        poll_id, result_offset, pos,
        try_cast(feature ->> '$.geometry.coordinates[0]' as double) as lon,
        try_cast(feature ->> '$.geometry.coordinates[1]' as double) as lat
    from saved_features
    where kind = 'outage'
        and (feature ->> '$.geometry.type') = 'Point'
        and json_type(feature, '$.geometry.coordinates[0]') in ('BIGINT', 'UBIGINT', 'DOUBLE')
        and json_type(feature, '$.geometry.coordinates[1]') in ('BIGINT', 'UBIGINT', 'DOUBLE')
)
select * exclude (bad_count, bad_time), case
    when coalesce(outage_id, '') = '' then 'no_id'
    when bad_count then 'bad_count'
    when bad_time then 'bad_time'
    when lon is null then 'bad_geometry'
end as fault
from mapped left join points using (poll_id, result_offset, pos)
