-- uses: feed_field_values, feeder_feed_geometry
with mapped as (
    select
        poll_id, result_offset, pos,
        max(text) filter (field = 'feeder_id') as feeder_id,
        max(text) filter (field = 'substation_id') as substation_id,
        max(text) filter (field = 'voltage_class') as voltage_class,
        max(text) filter (field = 'phase') as phase,
        max(count) filter (field = 'customers_served') as customers_served,
        bool_or(field = 'customers_served' and text is not null and count is null) as bad_count
    from feed_field_values
    where kind = 'feeder'
    group by poll_id, result_offset, pos
)
select
    mapped.* exclude (bad_count),
    case when geometry_type = 'LineString' and len(parts[1]) >= 2 then parts[1] end as geom,
    case
        when coalesce(feeder_id, '') = '' then 'no_id'
        when bad_count then 'bad_count'
        when geom is null then 'bad_geometry'
    end as fault
from mapped join feeder_feed_geometry using (poll_id, result_offset, pos)
