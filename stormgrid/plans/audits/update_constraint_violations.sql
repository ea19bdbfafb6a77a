with checked as (
    select outage_id, update_id, [
        if(outage_id is null, 'null_outage_id', null),
        if(status is null, 'null_status', null),
        if(started_at is null, 'null_started_at', null),
        if(lon is null or lat is null, 'null_geom', null),
        if(count(outage_id) over (partition by outage_id) > 1, 'repeated_key', null)
    ] as broken
    from outage_updates
)
select rule_name, outage_id, count(*) as n_rows, min(update_id) as first_update_id
from (select *, unnest(broken) as rule_name from checked)
where rule_name is not null
group by rule_name, outage_id
