-- The distinct pages of both feeds, each with its parsed body and its list of features.
with pages as (
    select distinct 'outage' as kind, * from outage_pages
    union all
    select distinct 'feeder' as kind, * from feeder_pages
),
parsed as (
    select *, case when http_status = 200 and json_valid(body) then body::json end as document
    from pages
)
select
    kind, poll_id, source, fetched_at, result_offset, http_status, document,
    case when json_type(document, '$.features') = 'ARRAY'
        then json_extract(document, '$.features[*]') else [] end as features
from parsed
