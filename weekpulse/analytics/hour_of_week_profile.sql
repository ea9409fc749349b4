WITH used AS (
    SELECT category, is_bot, actor_id, (isodow(created_at) - 1) * 24 + hour(created_at) AS slot
    FROM silver_events JOIN dim_event_type USING (event_type)
    WHERE created_at IS NOT NULL
), grid AS (
    SELECT category, is_bot, count(*) AS total, unnest(range(168)) AS slot
    FROM used
    GROUP BY category, is_bot
)
SELECT category, is_bot, (slot // 24)::INT AS dow_order, (slot % 24)::INT AS hour,
    count(used.slot) AS n_events, count(DISTINCT actor_id) AS n_actors, n_events / total AS share
FROM grid LEFT JOIN used USING (category, is_bot, slot)
GROUP BY category, is_bot, slot, total
