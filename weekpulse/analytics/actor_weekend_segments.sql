WITH weeks AS (
    SELECT date_trunc('week', created_at)::DATE AS week_start, actor_id, count(*) AS n,
        CASE
            WHEN bool_and(isodow(created_at) > 5) THEN 'weekend_only'
            WHEN bool_or(isodow(created_at) > 5) THEN 'both'
            ELSE 'weekday_only'
        END AS segment
    FROM silver_events
    WHERE created_at IS NOT NULL AND actor_id IS NOT NULL AND NOT is_bot
    GROUP BY week_start, actor_id
)
SELECT week_start, segment, count(*) AS n_actors, sum(n)::BIGINT AS n_events,
    count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS actor_share
FROM weeks
GROUP BY week_start, segment
