WITH named AS (
    SELECT file_key, n_bytes, try_strptime(
        regexp_extract(file_key, '(\d{4}-\d\d-\d\d-([01]?\d|2[0-3]))\.', 1), '%Y-%m-%d-%H'
    )::TIMESTAMPTZ AS hour_ts
    FROM bronze_objects
), judged AS (
    SELECT *, CASE
        WHEN file_key IS DISTINCT FROM strftime(hour_ts, '%Y-%m-%d-%-H.json.gz') THEN 'misnamed'
        WHEN n_bytes = 0 THEN 'empty'
    END AS finding
    FROM named
)
SELECT file_key, finding, n_bytes, hour_ts, count(created_at) AS n_events
FROM judged LEFT JOIN silver_events ON date_trunc('hour', created_at) = hour_ts
WHERE finding IS NOT NULL
GROUP BY ALL
