WITH known AS (
    SELECT *, date_trunc('hour', created_at) AS hour_ts
    FROM silver_events JOIN dim_event_type USING (event_type)
), actors AS (
    SELECT category, hour_ts, actor_id AS top_actor, count(*) AS top_actor_events
    FROM known WHERE actor_id IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY category, hour_ts ORDER BY count(*) DESC, actor_id) = 1
), repos AS (
    SELECT category, hour_ts, repo_name AS top_repo, count(*) AS top_repo_events
    FROM known WHERE repo_name IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY category, hour_ts ORDER BY count(*) DESC, repo_name) = 1
)
SELECT * EXCLUDE (spread, score), CASE
    WHEN 2 * top_actor_events >= n_events - baseline THEN 'account'
    WHEN 2 * top_repo_events >= n_events - baseline THEN 'repository'
    ELSE 'crowd'
END AS source
FROM hourly_anomalies
LEFT JOIN actors USING (category, hour_ts)
LEFT JOIN repos USING (category, hour_ts)
WHERE score > 0
