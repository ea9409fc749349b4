WITH visits AS (
    SELECT DISTINCT actor_id, created_at::DATE AS day,
        min(created_at::DATE) OVER (PARTITION BY actor_id) AS first_day
    FROM silver_events
    WHERE created_at IS NOT NULL AND actor_id IS NOT NULL AND NOT is_bot
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM visits
)
SELECT date,
    count(DISTINCT actor_id) FILTER (day = date) AS actors_1d,
    count(DISTINCT actor_id) FILTER (day > date - 7) AS actors_7d,
    count(DISTINCT actor_id) AS actors_28d,
    count(DISTINCT actor_id) FILTER (first_day = date) AS new_actors
FROM days LEFT JOIN visits ON day BETWEEN date - 27 AND date
GROUP BY date
