-- uses: judged_updates
with changes as (
    select *, row(status, cause_category, customers_affected, est_restoration) as state
    from judged_updates
    where outage_id is not null and edited_at is not null
    qualify state is distinct from lag(state) over (partition by outage_id order by edited_at, update_id)
)
select
    outage_id,
    (row_number() over edits)::int as version,
    edited_at as valid_from,
    lead(edited_at) over edits as valid_to,
    status, cause_category, customers_affected, est_restoration
from changes
window edits as (partition by outage_id order by edited_at, update_id)
