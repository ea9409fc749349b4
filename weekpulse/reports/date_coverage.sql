SELECT min(date) AS d0, max(date) AS d1, count(*) AS n_days,
    count(*) FILTER (isodow(date) > 5) AS n_weekend
FROM (SELECT DISTINCT date FROM fact_event_counts)
