SELECT event_type, count(*) AS n_events, count(*) FILTER (NOT is_bot) AS n_non_bot,
    count(DISTINCT repo_name) AS n_repos,
    min(created_at) AS first_seen, max(created_at) AS last_seen,
    count(*) / (SELECT count(*) FROM silver_events) AS share
FROM silver_events ANTI JOIN dim_event_type USING (event_type)
GROUP BY event_type
