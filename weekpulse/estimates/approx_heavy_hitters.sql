SELECT column_name, value, count(*) AS est_events
FROM (
    UNPIVOT (SELECT actor_login, repo_name FROM silver_events)
    ON actor_login, repo_name INTO NAME column_name VALUE value
)
GROUP BY column_name, value
QUALIFY count(*) * 1000 >= sum(count(*)) OVER (PARTITION BY column_name)
