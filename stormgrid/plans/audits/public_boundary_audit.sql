-- uses: sightings
with allowed(layer, names, bands) as (
    values
        (
            'outages_public',
            ['outage_id', 'status', 'cause_category', 'started_at', 'est_restoration', 'customers_band'],
            ['under_50', '50_250', 'over_250']
        ),
        (
            'feeders_public',
            ['feeder_id', 'voltage_class', 'customers_band', 'last_edited'],
            ['under_500', '500_1500', 'over_1500']
        )
),
readable as (
    select *, [
        number::double
        for number in json_extract(document, ['$.geometry.coordinates[0]', '$.geometry.coordinates[1]'])
        if json_type(number) in ('BIGINT', 'UBIGINT', 'DOUBLE')
    ] as numbers
    from sightings join allowed using (layer)
    where properties is not null
),
findings(endpoint, layer, finding, detail) as (
    select endpoint, layer, 'extra_layer', '' from sightings anti join allowed using (layer)
    union all
    select endpoint, layer, 'unreadable', '' from sightings join allowed using (layer)
    where properties is null
    union all
    select endpoint, layer, 'extra_column', unnest([n for n in json_keys(properties) if n not in names])
    from readable
    union all
    select endpoint, layer, 'missing_column', unnest([n for n in names if n not in json_keys(properties)])
    from readable
    union all
    select endpoint, layer, 'bad_band', '' from readable
    where list_contains(bands, properties ->> '$.customers_band') is not true
    union all
    select endpoint, layer, 'not_active', '' from readable
    where layer = 'outages_public' and (properties ->> '$.status') is distinct from 'active'
    union all
    select endpoint, layer, 'off_grid', '' from readable
    where layer = 'outages_public' and (
        (document ->> '$.geometry.type') is distinct from 'Point'
        or len([n for n in numbers if abs(n - round(n / 2e-3) * 2e-3) <= 1e-9]) < 2
    )
)
select *, count(*) as features from findings group by all
union all
select *, 'missing_layer', '', 0
from (
    select endpoint, unnest(['outages_public', 'feeders_public']) from sightings
    except
    select endpoint, layer from sightings
)
