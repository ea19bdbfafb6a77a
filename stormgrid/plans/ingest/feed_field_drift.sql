-- uses: saved_features, looked_up_names
with sent as (
    select kind, source, member.key as field_name, case member.type
        when 'VARCHAR' then 'string'
        when 'BIGINT' then 'number'
        when 'UBIGINT' then 'number'
        when 'DOUBLE' then 'number'
        else lower(member.type)
    end as json_type
    from saved_features, json_each(properties) as member
),
expected as (
    select
        kind,
        field_name,
        if(field like 'customers%' or field_name = 'OBJECTID', 'number', 'string') as expected_type
    from looked_up_names, unnest(names) as listed(field_name)
)
select kind, source, field_name, json_type, count(*) as features, case
    when expected_type is null then 'unmapped'
    when json_type in ('null', expected_type) then 'ok'
    else 'wrong_type'
end as verdict
from sent left join expected using (kind, field_name)
group by all
union all
select kind, source, field, 'absent', count(*), 'absent'
from saved_features join looked_up_names using (kind)
where not list_has_any(json_keys(properties), names)
group by kind, source, field
