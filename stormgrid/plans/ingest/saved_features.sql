-- Every feature of every readable page, with its properties or attributes.
-- uses: saved_pages
with listed as (
    select
        kind, poll_id, source, fetched_at, result_offset,
        coalesce((document ->> '$.spatialReference.wkid') in ('102100', '3857'), false) as in_metres,
        (generate_subscripts(features, 1) - 1)::int as pos,
        unnest(features) as feature
    from saved_pages
),
opened as (
    select *, feature -> if(kind = 'outage', '$.properties', '$.attributes') as sent from listed
)
select * exclude (sent), if(json_type(sent) = 'OBJECT', sent, '{}'::json) as properties
from opened
