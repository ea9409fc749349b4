SELECT actor_id, count(*) AS n_events, count(DISTINCT created_at::DATE) AS n_days,
    count(DISTINCT hour(created_at)) AS n_hours,
    avg((isodow(created_at) > 5)::INT) AS weekend_share, entropy(hour(created_at)) AS hour_entropy
FROM silver_events
WHERE created_at IS NOT NULL AND actor_id IS NOT NULL AND NOT is_bot
GROUP BY actor_id
HAVING n_hours >= 20
