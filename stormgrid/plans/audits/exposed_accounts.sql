-- uses: sightings
with words as (
    select
        endpoint,
        captured_at,
        unnest(regexp_extract_all(member.value ->> '$', '[A-Za-z0-9-]+')) as account_number
    from sightings, json_each(properties) as member
    where member.type = 'VARCHAR'
)
select
    account_number,
    count(distinct service_point_id) as service_points,
    count(distinct endpoint) as endpoints,
    min(captured_at) as first_seen,
    max(captured_at) as last_seen
from words join service_points using (account_number)
group by account_number
