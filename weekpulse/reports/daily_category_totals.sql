WITH days AS (
    SELECT category, created_at::DATE AS date, count(*) AS daily_events
    FROM silver_events JOIN dim_event_type USING (event_type)
    WHERE created_at IS NOT NULL AND NOT is_bot
    GROUP BY ALL
)
SELECT d.category, d.date, d.daily_events,
    avg(e.daily_events) FILTER (e.date > d.date - 7) AS avg_7d,
    max(e.daily_events) FILTER (e.date = d.date - 7) AS week_before
FROM days d JOIN days e ON e.category = d.category AND e.date BETWEEN d.date - 7 AND d.date
GROUP BY ALL
