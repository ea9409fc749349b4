-- The fact table's non-bot events of known types, per category and date.
SELECT category, date, sum(event_count) AS daily_events,
    if(isodow(date) > 5, 'weekend', 'weekday') AS part_of_week,
    strftime(date, '%a') AS dow, (isodow(date) - 1)::INT AS dow_order
FROM fact_event_counts JOIN dim_event_type USING (event_type)
WHERE NOT is_bot
GROUP BY category, date
