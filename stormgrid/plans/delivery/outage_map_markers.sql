-- uses: outages_public
select
    outage_id, customers_band, radius, color,
    concat_ws(
        chr(10),
        outage_id,
        concat('cause: ', cause_category),
        'customers: ' || customers_band,
        'est. restoration: '
        || coalesce(strftime(est_restoration at time zone 'UTC', '%Y-%m-%d %H:%M:%S'), 'assessing')
    ) as label,
    lon, lat
from outages_public
join (values ('over_250', 11, '#d7301f'), ('50_250', 8, '#fc8d59'), ('under_50', 5, '#fdcc8a'))
    as styles(customers_band, radius, color) using (customers_band)
