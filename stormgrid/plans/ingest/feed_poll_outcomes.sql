-- uses: saved_pages
with judged as (
    select *, case
        when result_offset != coalesce(sum(len(features)) over earlier, 0) then 'gap'
        when http_status is distinct from 200 then 'http_error'
        when json_type(document) is distinct from 'OBJECT' then 'malformed'
        when list_contains(json_keys(document), 'error') then 'service_error'
    end as defect
    from saved_pages
    window earlier as (
        partition by kind, poll_id order by result_offset
        rows between unbounded preceding and 1 preceding
    )
)
select
    kind,
    poll_id,
    arg_min(source, result_offset) as source,
    count(*) as pages,
    sum(len(judged.features))::bigint as features,
    coalesce(
        arg_min(defect, result_offset) filter (defect is not null),
        if(arg_max(len(judged.features), result_offset) = 0, 'complete', 'unfinished')
    ) as outcome
from judged
group by kind, poll_id
