SELECT date_trunc('hour', created_at) AS hour_ts, event_type, is_bot,
    count(*) AS event_count, created_at::DATE AS date
FROM silver_events
WHERE created_at IS NOT NULL
GROUP BY ALL
