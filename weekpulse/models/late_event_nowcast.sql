WITH aged AS (
    SELECT created_at::DATE AS date, greatest(ingest_date - created_at::DATE, 0) AS lag,
        (max(ingest_date) OVER () - created_at::DATE)::INT AS age_days
    FROM silver_events
    WHERE created_at IS NOT NULL
), ratios AS (
    SELECT step, avg((lag < step)::INT) AS ratio
    FROM (SELECT DISTINCT lag AS step FROM aged WHERE lag > 0)
    JOIN aged ON lag <= step AND step < age_days
    GROUP BY step
), days AS (
    SELECT date, age_days, count(*) AS n_events, count(*) FILTER (lag < age_days) AS n_settled
    FROM aged GROUP BY ALL
), shares AS (
    SELECT *, CASE WHEN age_days > 0 THEN
        (SELECT coalesce(product(ratio), 1) FROM ratios WHERE step >= days.age_days)
    END AS share_arrived
    FROM days
), estimates AS (
    SELECT *, n_settled / nullif(share_arrived, 0) AS extrapolated FROM shares
)
SELECT date, age_days, n_events, share_arrived,
    greatest(n_events, if(share_arrived IS NULL, avg(extrapolated) OVER weeks, extrapolated))
        AS expected_events,
    share_arrived IS NULL AS is_partial
FROM estimates
WINDOW weeks AS (PARTITION BY isodow(date) ORDER BY date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
