-- Every two repositories that share a person, by brute force.
WITH links AS (
    SELECT repo_name, actor_id, count(*) OVER (PARTITION BY repo_name) AS size
    FROM silver_events
    WHERE NOT is_bot AND actor_id IS NOT NULL AND repo_name IS NOT NULL
    GROUP BY repo_name, actor_id
)
SELECT a.repo_name, b.repo_name AS other_repo, least(a.size, b.size) AS smaller_size,
    count(*) AS n_shared, n_shared / (a.size + b.size - n_shared) AS jaccard
FROM links a JOIN links b ON a.actor_id = b.actor_id AND a.repo_name <> b.repo_name
GROUP BY a.repo_name, b.repo_name, a.size, b.size
