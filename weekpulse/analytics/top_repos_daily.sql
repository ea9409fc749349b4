WITH counts AS (
    SELECT created_at::DATE AS date, category, repo_name,
        count(*) AS n_events, count(DISTINCT actor_id) AS n_actors
    FROM silver_events JOIN dim_event_type USING (event_type)
    WHERE created_at IS NOT NULL AND repo_name IS NOT NULL AND NOT is_bot
    GROUP BY ALL
)
SELECT date, category,
    (row_number() OVER (
        PARTITION BY date, category ORDER BY n_events DESC, repo_name
    ))::INT AS rank,
    repo_name, n_events, n_actors
FROM counts
QUALIFY rank <= 10
