WITH marked AS (
    SELECT *, coalesce(
        created_at - lag(created_at) OVER (PARTITION BY actor_id ORDER BY created_at)
            > INTERVAL 30 MINUTE,
        true
    ) AS opens
    FROM silver_events
    WHERE created_at IS NOT NULL AND actor_id IS NOT NULL
), numbered AS (
    SELECT *,
        (sum(opens::INT) OVER (PARTITION BY actor_id ORDER BY created_at))::BIGINT AS session_no
    FROM marked
)
SELECT actor_id, session_no, min(created_at) AS started_at, max(created_at) AS ended_at,
    count(*) AS n_events, count(DISTINCT repo_name) AS n_repos, bool_or(is_bot) AS is_bot,
    if(isodow(started_at) > 5, 'weekend', 'weekday') AS part_of_week
FROM numbered
GROUP BY actor_id, session_no
