SELECT ingest_date, date_diff('hour', date_trunc('hour', created_at), file_hour) AS lag_hours,
    count(*) AS n_events, count(*) FILTER (date <> ingest_date) AS n_other_day
FROM parsed_lines
WHERE reason IS NULL
GROUP BY ALL
