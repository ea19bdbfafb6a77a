-- uses: feeders_public
select
    feeder_id, voltage_class, customers_band,
    case voltage_class
        when '138kV/25kV' then '#2166ac'
        when '69kV/12.5kV' then '#67a9cf'
        else '#999999'
    end as color,
    geom
from feeders_public
