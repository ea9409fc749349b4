WITH filled AS (
    SELECT 'silver_events' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM silver_events
    UNION ALL BY NAME
    SELECT 'gold_counts' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM gold_counts
    UNION ALL BY NAME
    SELECT 'event_type_offers' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM event_type_offers
)
SELECT table_name, column_name, n_rows, n_rows - n_filled AS n_null,
    table_name = 'gold_counts'
        OR (table_name = 'event_type_offers' AND column_name IN ('event_type', 'category'))
        AS required,
    NOT required OR n_null = 0 AS passed
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled
)
