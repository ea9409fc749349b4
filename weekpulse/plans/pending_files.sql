WITH hours AS (
    SELECT start::DATE AS date, hour(start)::INT AS hour,
        strftime(start, '%Y-%m-%d-%-H.json.gz') AS file_key
    FROM range(TIMESTAMP '2024-11-18', TIMESTAMP '2025-01-29', INTERVAL 1 HOUR) AS t(start)
)
SELECT date, hour, file_key, 'https://archive.invalid/' || file_key AS url,
    landed_at IS NULL AS pending, n_bytes
FROM hours LEFT JOIN bronze_objects USING (file_key)
