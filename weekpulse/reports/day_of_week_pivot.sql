SELECT dow, dow_order,
    round(avg(daily_events) FILTER (category = 'mechanical'))::BIGINT AS mechanical,
    round(avg(daily_events) FILTER (category = 'human-social'))::BIGINT AS human_social
FROM served_daily
GROUP BY ALL
ORDER BY dow_order
