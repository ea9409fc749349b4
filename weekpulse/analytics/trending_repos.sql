WITH weeks AS (
    SELECT date_trunc('week', created_at)::DATE AS week_start, repo_name,
        count(DISTINCT actor_id) AS stars
    FROM silver_events
    WHERE event_type = 'WatchEvent' AND NOT is_bot
        AND created_at IS NOT NULL AND actor_id IS NOT NULL AND repo_name IS NOT NULL
    GROUP BY ALL
), gains AS (
    SELECT w.*, coalesce(b.stars, 0) AS stars_before, w.stars - stars_before AS gain
    FROM weeks w LEFT JOIN weeks b ON b.repo_name = w.repo_name AND b.week_start = w.week_start - 7
)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, repo_name))::INT AS rank,
    repo_name, stars, stars_before, gain
FROM gains
WHERE gain > 0 AND week_start > (SELECT min(week_start) FROM weeks)
QUALIFY rank <= 20
