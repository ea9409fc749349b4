WITH members AS (
    SELECT actor_id, created_at, min(created_at) OVER (PARTITION BY actor_id) AS joined
    FROM silver_events
    WHERE created_at IS NOT NULL AND actor_id IS NOT NULL AND NOT is_bot
), weeks AS (
    SELECT DISTINCT actor_id, date_trunc('week', joined)::DATE AS cohort_week,
        if(isodow(joined) > 5, 'weekend', 'weekday') AS started_on,
        ((created_at::DATE - cohort_week) // 7)::INT AS week_offset
    FROM members
), cohorts AS (
    SELECT cohort_week, started_on, count(DISTINCT actor_id) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT cohort_week, started_on, week_offset, cohort_size, count(*) AS n_active,
    count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week, started_on)
GROUP BY cohort_week, started_on, week_offset, cohort_size
