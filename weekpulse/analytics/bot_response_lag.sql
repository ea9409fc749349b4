WITH used AS (
    SELECT * FROM silver_events WHERE created_at IS NOT NULL AND repo_name IS NOT NULL
), lags AS (
    SELECT t.repo_name, (epoch_us(b.created_at) - epoch_us(t.created_at)) / 1e6 AS lag_s
    FROM (SELECT * FROM used WHERE NOT is_bot AND event_type IN ('PushEvent', 'PullRequestEvent')) t
    ASOF LEFT JOIN (SELECT * FROM used WHERE is_bot) b
        ON b.repo_name = t.repo_name AND t.created_at < b.created_at
)
SELECT repo_name, count(*) AS n_triggers, count(*) FILTER (lag_s <= 3600) AS n_answered,
    avg(lag_s) FILTER (lag_s <= 3600) AS avg_lag_s, max(lag_s) FILTER (lag_s <= 3600) AS max_lag_s
FROM lags
GROUP BY repo_name
