SELECT id, created_at, event_type, actor_id, repo_name, category, label,
    if(isodow(created_at) > 5, 'weekend', 'weekday') AS part_of_week,
    strftime(created_at, '%a') AS dow, (isodow(created_at) - 1)::INT AS dow_order
FROM silver_events JOIN dim_event_type USING (event_type)
WHERE created_at IS NOT NULL AND NOT is_bot
