-- One row per feature and mapped column, with the chosen value read as text, count and instant.
-- uses: saved_features, looked_up_names
with offered as (
    select
        kind, poll_id, result_offset, pos, field,
        [properties -> ('$.' || name) for name in names] as sent,
        [
            value for value in sent
            if value::varchar not in ('null', '""', '0', '0.0', '-0.0', 'false', '[]', '{}')
        ][1] as filled,
        coalesce(filled, if(field = 'status', '"active"'::json, sent[-1])) as value
    from saved_features join looked_up_names using (kind)
),
typed as (
    select
        *,
        value ->> '$' as text,
        case when json_type(value) in ('BIGINT', 'UBIGINT', 'DOUBLE') then text::double end as number,
        regexp_extract(
            text,
            '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?$',
            ['day', 'minute', 'second', 'zone']
        ) as iso
    from offered
)
select
    kind, poll_id, result_offset, pos, field, text,
    case
        when number is not null then try_cast(round(number) as int)
        when regexp_full_match(text, '\s*[+-]?\d+\s*') then try_cast(text as int)
    end as count,
    case
        when number between -62135596800000 and 253402300799999
            then make_timestamptz((number * 1000)::bigint)
        when number is null then try_cast(
            iso.day || ' ' || coalesce(nullif(iso.minute, ''), '00:00')
            || coalesce(nullif(iso.second, ''), ':00') || coalesce(nullif(iso.zone, ''), 'Z')
            as timestamptz
        )
    end as instant
from typed
