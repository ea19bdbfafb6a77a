-- uses: saved_features
with named as (
    select
        poll_id, result_offset, pos, in_metres,
        feature -> '$.geometry' as shape,
        case
            when coalesce(json_type(shape), 'NULL') = 'NULL' then null
            when list_contains(json_keys(shape), 'x') then 'Point'
            when json_array_length(shape, '$.paths') = 1 then 'LineString'
            when list_contains(json_keys(shape), 'paths') then 'MultiLineString'
            when list_contains(json_keys(shape), 'rings') then 'Polygon'
            else 'unsupported'
        end as geometry_type,
        case geometry_type
            when 'Point' then json_array(json_array(json_array(shape -> '$.x', shape -> '$.y')))
            when 'Polygon' then shape -> '$.rings'
            else shape -> '$.paths'
        end as nested
    from saved_features
    where kind = 'feeder'
),
numbered as (
    select *, case when json_type(nested) = 'ARRAY' then [
        case when json_type(part) = 'ARRAY' then [
            [
                if(json_type(number) in ('BIGINT', 'UBIGINT', 'DOUBLE'), number::double, null)
                for number in [vertex -> '$[0]', vertex -> '$[1]']
            ]
            for vertex in json_extract(part, '$[*]')
        ] else [[null, null]] end
        for part in json_extract(nested, '$[*]')
    ] end as positions
    from named
)
select
    poll_id, result_offset, pos, geometry_type,
    in_metres as reprojected,
    case when list_count(flatten(flatten(positions))) = 2 * len(flatten(positions)) then [
        [
            if(
                in_metres,
                {x: degrees(p[1] / 6378137), y: degrees(atan(sinh(p[2] / 6378137)))},
                {x: p[1], y: p[2]}
            )
            for p in part
        ]
        for part in positions
    ] end as parts
from numbered
