SELECT table_name, key_value, count(*) AS n_rows
FROM (
    SELECT 'dim_event_type' AS table_name, event_type AS key_value FROM dim_event_type
    UNION ALL SELECT 'event_type_offers', event_type FROM event_type_offers
    UNION ALL SELECT 'silver_events', id FROM silver_events
)
GROUP BY ALL
HAVING count(*) > 1 OR key_value IS NULL
