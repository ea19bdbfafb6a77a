-- The distinct served features, parsed where they are JSON.
select
    *,
    case when json_valid(feature) then feature::json end as document,
    case when json_type(document, '$.properties') = 'OBJECT' then document -> '$.properties' end
        as properties
from (select distinct * from served_features)
