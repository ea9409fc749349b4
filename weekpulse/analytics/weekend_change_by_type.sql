WITH days AS (
    SELECT event_type, is_bot, created_at::DATE AS day, isodow(created_at) > 5 AS weekend,
        count(*) AS n
    FROM silver_events
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT event_type, is_bot,
    count(*) FILTER (NOT weekend) AS n_weekdays, count(*) FILTER (weekend) AS n_weekend_days,
    avg(n) FILTER (NOT weekend) AS weekday_avg, avg(n) FILTER (weekend) AS weekend_avg,
    weekend_avg / weekday_avg AS ratio,
    (weekend_avg - weekday_avg) / nullif(sqrt(
        var_samp(n) FILTER (weekend) / n_weekend_days
        + var_samp(n) FILTER (NOT weekend) / n_weekdays
    ), 0) AS t_stat
FROM days
GROUP BY event_type, is_bot
