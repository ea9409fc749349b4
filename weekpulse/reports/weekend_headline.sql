WITH means AS (
    SELECT category,
        round(avg(daily_events) FILTER (part_of_week = 'weekday'))::BIGINT AS weekday_avg,
        round(avg(daily_events) FILTER (part_of_week = 'weekend'))::BIGINT AS weekend_avg
    FROM served_daily
    GROUP BY category
)
SELECT *,
    round_even(100 * (weekend_avg - weekday_avg) / nullif(weekday_avg, 0), 0)::BIGINT AS pct_change,
    format('{:,}/day', weekend_avg) AS value_text,
    pct_change || '%' AS change_text
FROM means
