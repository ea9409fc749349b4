SELECT category, part_of_week, round(avg(daily_events))::BIGINT AS avg_events_per_day
FROM served_daily
GROUP BY ALL
