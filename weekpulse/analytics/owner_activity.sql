WITH used AS (
    SELECT *, nullif(regexp_extract(repo_name, '^([^/]*)/', 1), '') AS owner,
        count(*) OVER (PARTITION BY repo_name) AS repo_events
    FROM silver_events
    WHERE repo_name IS NOT NULL
)
SELECT owner, count(*) AS n_events, count(*) FILTER (is_bot) AS bot_events,
    count(DISTINCT repo_name) AS n_repos, count(DISTINCT actor_id) FILTER (NOT is_bot) AS n_actors,
    first(repo_name ORDER BY repo_events DESC, repo_name) AS top_repo
FROM used
GROUP BY owner
