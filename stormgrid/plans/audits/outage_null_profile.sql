with flags as (
    select
        regexp_extract(outage_id, '^[A-Za-z]*') as id_prefix,
        columns([
            'feeder_id', 'cause_category', 'crew_notes', 'est_restoration', 'restored_at',
            'customers_affected'
        ]) is null
    from outages
)
select
    id_prefix,
    column_name,
    count(*) as n_rows,
    count(*) filter (missing) as n_missing,
    n_missing / n_rows as missing_share
from (unpivot flags on columns(* exclude (id_prefix)) into name column_name value missing)
group by id_prefix, column_name
