WITH busy AS (
    SELECT DISTINCT date_trunc('hour', created_at) AS start FROM silver_events
), hours AS (
    SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 HOUR)) AS start FROM busy
), idle AS (
    SELECT start, epoch(start) / 3600 - row_number() OVER (ORDER BY start) AS run,
        strftime(start, '%Y-%m-%d-%-H.json.gz') AS file_key
    FROM hours ANTI JOIN busy USING (start)
)
SELECT min(start) AS first_hour, max(start) AS last_hour,
    count(*) AS n_hours, count(landed_at) AS n_landed
FROM idle LEFT JOIN bronze_objects USING (file_key)
GROUP BY run
