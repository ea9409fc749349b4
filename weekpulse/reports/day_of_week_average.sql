SELECT dow, dow_order, category, round(avg(daily_events))::BIGINT AS avg_events
FROM served_daily
GROUP BY ALL
ORDER BY dow_order, category
