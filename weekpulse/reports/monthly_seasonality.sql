WITH months AS (
    SELECT category, date_trunc('month', date)::DATE AS month_start, part_of_week,
        count(*) AS n_days, avg(daily_events) AS avg_events
    FROM served_daily
    GROUP BY ALL
), overall AS (
    SELECT category, part_of_week, avg(daily_events) AS mean FROM served_daily GROUP BY ALL
)
SELECT m.*, m.avg_events / nullif(mean, 0) AS season_index,
    m.avg_events / nullif(y.avg_events, 0) AS year_ratio
FROM months m
JOIN overall USING (category, part_of_week)
LEFT JOIN months y ON y.category = m.category AND y.part_of_week = m.part_of_week
    AND y.month_start = m.month_start - INTERVAL 1 YEAR
