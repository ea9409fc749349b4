WITH spellings AS (
    SELECT repo_name, count(*) AS n_events, lower(nfc_normalize(trim(repo_name))) AS loose_name
    FROM silver_events
    WHERE repo_name IS NOT NULL
    GROUP BY repo_name
)
SELECT repo_name,
    first(repo_name) OVER (PARTITION BY loose_name ORDER BY n_events DESC, repo_name) AS usual_name,
    n_events, n_events / sum(n_events) OVER (PARTITION BY loose_name) AS share
FROM spellings
QUALIFY count(*) OVER (PARTITION BY loose_name) > 1
