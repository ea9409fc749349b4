WITH used AS (
    SELECT * FROM silver_events
    WHERE NOT is_bot AND created_at IS NOT NULL AND actor_id IS NOT NULL AND repo_name IS NOT NULL
), stars AS (
    SELECT repo_name, actor_id, min(created_at) AS starred
    FROM used WHERE event_type = 'WatchEvent' GROUP BY ALL
), forks AS (
    SELECT repo_name, actor_id, starred,
        min(created_at) FILTER (event_type = 'ForkEvent' AND created_at > starred) AS forked
    FROM stars JOIN used USING (repo_name, actor_id)
    GROUP BY ALL
), pulls AS (
    SELECT repo_name, actor_id, starred, forked,
        bool_or(event_type = 'PullRequestEvent' AND created_at > forked) AS pulled
    FROM forks JOIN used USING (repo_name, actor_id)
    GROUP BY ALL
)
SELECT repo_name, count(*) AS n_starred, count(forked) AS n_forked,
    count(*) FILTER (pulled) AS n_pulled,
    avg((epoch_us(forked) - epoch_us(starred)) / 3.6e9) AS avg_hours_to_fork
FROM pulls
GROUP BY repo_name
