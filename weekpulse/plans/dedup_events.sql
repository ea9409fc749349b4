SELECT *, count(*) OVER copies AS n_copies,
    count(DISTINCT (created_at, event_type, actor_login, actor_id, repo_name, is_bot, date))
        OVER copies AS n_versions
FROM silver_events
WHERE id IS NOT NULL
WINDOW copies AS (PARTITION BY id)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY ingest_date, created_at, event_type, actor_login, actor_id, repo_name, is_bot, date
) = 1
UNION ALL
SELECT *, 1, 1 FROM silver_events WHERE id IS NULL
