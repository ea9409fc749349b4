WITH counts AS (
    SELECT is_bot, if(isodow(created_at) > 5, 'weekend', 'weekday') AS part_of_week, actor_id,
        count(*) AS size
    FROM silver_events
    WHERE created_at IS NOT NULL AND actor_id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY is_bot, part_of_week) AS n,
        row_number() OVER (PARTITION BY is_bot, part_of_week ORDER BY size) AS place
    FROM counts
)
SELECT is_bot, part_of_week, n AS n_actors, sum(size)::BIGINT AS n_events,
    max(size) FILTER (place = ceil(n / 2)) AS median_events,
    sum(size) FILTER (place > n - ceil(n / 100)) / n_events AS top_share,
    sum(size * (2 * place - n - 1)) / n / n_events AS gini
FROM ranked
GROUP BY is_bot, part_of_week, n
