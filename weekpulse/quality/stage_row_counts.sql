SELECT ingest_date, count(DISTINCT file_key) AS n_files, count(*) AS n_lines,
    count(*) FILTER (reason = 'blank') AS n_blank,
    count(*) FILTER (reason <> 'blank') AS n_rejected,
    count(*) FILTER (reason IS NULL) AS n_silver,
    count(*) FILTER (reason IS NULL AND is_bot) AS n_bot,
    count(*) FILTER (reason IS NULL AND NOT is_bot AND category IS NULL) AS n_unknown,
    count(*) FILTER (reason IS NULL AND NOT is_bot AND category IS NOT NULL) AS n_reported
FROM parsed_lines LEFT JOIN dim_event_type USING (event_type)
GROUP BY ingest_date
