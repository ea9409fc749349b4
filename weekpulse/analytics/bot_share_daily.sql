WITH days AS (
    SELECT created_at::DATE AS date, count(*) AS n_events, count(*) FILTER (is_bot) AS bot_events,
        bot_events / n_events AS bot_share, count(DISTINCT actor_login) FILTER (is_bot) AS n_bots
    FROM silver_events
    WHERE created_at IS NOT NULL
    GROUP BY created_at::DATE
), leaders AS (
    SELECT created_at::DATE AS day, actor_login AS top_bot, count(*) AS top_bot_events
    FROM silver_events
    WHERE is_bot AND actor_login IS NOT NULL
    GROUP BY day, top_bot
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY top_bot_events DESC, top_bot) = 1
)
SELECT days.*, top_bot, top_bot_events FROM days LEFT JOIN leaders ON day = date
