WITH used AS (
    SELECT repo_name, actor_id, created_at::DATE AS day, isodow(created_at) > 5 AS weekend
    FROM silver_events
    WHERE created_at IS NOT NULL AND repo_name IS NOT NULL AND NOT is_bot
)
SELECT repo_name, count(*) FILTER (NOT weekend) AS weekday_events,
    count(*) FILTER (weekend) AS weekend_events, count(DISTINCT actor_id) AS n_actors,
    (weekend_events / (SELECT nullif(count(DISTINCT day), 0) FROM used WHERE weekend))
        / (nullif(weekday_events, 0) / (SELECT count(DISTINCT day) FROM used WHERE NOT weekend))
        AS lift
FROM used
GROUP BY repo_name
