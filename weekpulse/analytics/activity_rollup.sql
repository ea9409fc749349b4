SELECT grouping(week_start, category, is_bot)::INT AS level, week_start, category, is_bot,
    count(*) AS n_events, count(DISTINCT actor_id) AS n_actors, count(DISTINCT repo_name) AS n_repos
FROM (
    SELECT *, date_trunc('week', created_at)::DATE AS week_start
    FROM silver_events LEFT JOIN dim_event_type USING (event_type)
    WHERE created_at IS NOT NULL
)
GROUP BY CUBE (week_start, category, is_bot)
HAVING count(*) > 0
