WITH counts AS (
    SELECT category, date_trunc('hour', created_at) AS hour_ts, count(*) AS n
    FROM silver_events JOIN dim_event_type USING (event_type)
    WHERE created_at IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT category, unnest(
        (SELECT generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR) FROM counts)
    ) AS hour_ts
    FROM (SELECT DISTINCT category FROM counts)
), centred AS (
    SELECT category, hour_ts, coalesce(n, 0) AS n_events,
        median(coalesce(n, 0)::DOUBLE)
            OVER (PARTITION BY category, hour(hour_ts), isodow(hour_ts) > 5) AS baseline
    FROM grid LEFT JOIN counts USING (category, hour_ts)
), scaled AS (
    SELECT *, median(abs(n_events - baseline))
        OVER (PARTITION BY category, hour(hour_ts), isodow(hour_ts) > 5) AS spread
    FROM centred
)
SELECT *, (n_events - baseline) / greatest(spread, 1) AS score FROM scaled WHERE abs(score) > 5
