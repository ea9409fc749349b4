WITH variants AS (
    SELECT 'as_reported' AS variant, * FROM silver_events
    UNION ALL BY NAME
    SELECT 'without_redeliveries' AS variant, * FROM dedup_events
    UNION ALL BY NAME
    SELECT 'without_undeclared_bots' AS variant, *
    FROM silver_events ANTI JOIN (FROM actor_reviews WHERE automated) USING (actor_id)
    UNION ALL BY NAME
    SELECT 'ordinary_days_only' AS variant, *
    FROM silver_events
    WHERE created_at::DATE IN (
        SELECT date FROM working_calendar WHERE day_type IN ('workday', 'weekend')
    )
), totals AS (
    SELECT variant, category, created_at::DATE AS day, count(*) AS n
    FROM variants JOIN dim_event_type USING (event_type)
    WHERE created_at IS NOT NULL AND NOT is_bot
    GROUP BY ALL
)
SELECT variant, category,
    round(avg(n) FILTER (isodow(day) <= 5))::BIGINT AS weekday_avg,
    round(avg(n) FILTER (isodow(day) > 5))::BIGINT AS weekend_avg,
    round_even(100 * (weekend_avg - weekday_avg) / weekday_avg, 0)::BIGINT AS pct_change
FROM totals
GROUP BY variant, category
