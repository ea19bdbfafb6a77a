-- uses: sightings
select
    endpoint, layer, geometry_type, srid,
    count(*) as features,
    count(*) filter (
        geometry_type != 'Geometry' and (document ->> '$.geometry.type') is distinct from geometry_type
    ) as mismatched,
    case
        when coalesce(geometry_type, 'Geometry') = 'Geometry' or coalesce(srid, 0) = 0 then 'untyped'
        when srid != 4326 then 'wrong_srid'
        when mismatched > 0 then 'wrong_type'
        else 'ok'
    end as verdict
from sightings
group by endpoint, layer, geometry_type, srid
