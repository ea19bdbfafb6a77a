-- The property names that each column is looked up under, in order.
select * from (values
    ('outage', 'outage_id', ['outage_id', 'OUTAGE_ID', 'OBJECTID']),
    ('outage', 'feeder_id', ['feeder_id', 'FEEDER_ID']),
    ('outage', 'status', ['status']),
    ('outage', 'cause_category', ['cause_category', 'CAUSE']),
    ('outage', 'crew_notes', ['crew_notes']),
    ('outage', 'started_at', ['started_at']),
    ('outage', 'est_restoration', ['est_restoration']),
    ('outage', 'customers_affected', ['customers_affected', 'CUST_AFFECTED', 'customer_affected']),
    ('feeder', 'feeder_id', ['feeder_id', 'FEEDER_ID']),
    ('feeder', 'substation_id', ['substation_id', 'SUBSTATION_ID']),
    ('feeder', 'voltage_class', ['voltage_class', 'VOLTAGE_CLASS']),
    ('feeder', 'phase', ['phase', 'PHASE']),
    ('feeder', 'customers_served', ['customers_served', 'CUSTOMERS_SERVED'])
) as lookups(kind, field, names)
