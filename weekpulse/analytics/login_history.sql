WITH changes AS (
    SELECT actor_id, min(actor_login) AS login, created_at
    FROM silver_events
    WHERE created_at IS NOT NULL AND actor_id IS NOT NULL AND actor_login IS NOT NULL
    GROUP BY actor_id, created_at
    QUALIFY login IS DISTINCT FROM lag(login) OVER (PARTITION BY actor_id ORDER BY created_at)
)
SELECT actor_id, (row_number() OVER in_order)::INT AS version, login AS actor_login,
    created_at AS valid_from, lead(created_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY actor_id ORDER BY created_at)
