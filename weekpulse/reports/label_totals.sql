SELECT label, sum(event_count)::BIGINT AS events
FROM fact_event_counts JOIN dim_event_type USING (event_type)
WHERE NOT is_bot
GROUP BY ALL
ORDER BY events DESC
