WITH totals AS (
    SELECT category, if(isodow(created_at) > 5, 'weekend', 'weekday') AS part_of_week,
        count(DISTINCT created_at::DATE) AS n_days,
        count(DISTINCT (actor_id, created_at::DATE)) AS n_visits,
        count(DISTINCT (actor_id, date_trunc('hour', created_at))) AS n_hours,
        count(*) AS n_events
    FROM silver_events JOIN dim_event_type USING (event_type)
    WHERE created_at IS NOT NULL AND actor_id IS NOT NULL AND NOT is_bot
    GROUP BY ALL
)
SELECT category, part_of_week, n_visits / n_days AS people_per_day,
    n_hours / n_visits AS hours_per_person, n_events / n_hours AS events_per_hour,
    n_events / n_days AS events_per_day
FROM totals
