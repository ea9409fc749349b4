WITH days AS (
    SELECT created_at::DATE AS date,
        count(DISTINCT actor_id) FILTER (NOT is_bot) AS n_people,
        count(DISTINCT hour(created_at))::INT AS n_hours
    FROM silver_events
    WHERE created_at IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT d.*, d.n_hours >= 0.9::DOUBLE * median(e.n_hours) AS complete
    FROM days d JOIN days e ON e.date BETWEEN d.date - 14 AND d.date + 14
    GROUP BY d.date, d.n_people, d.n_hours
)
SELECT d.date, d.n_people, d.n_hours,
    median(e.n_people) FILTER (e.complete AND isodow(e.date) <= 5) AS usual_weekday,
    median(e.n_people) FILTER (e.complete AND isodow(e.date) > 5) AS usual_weekend,
    CASE
        WHEN NOT d.complete THEN 'incomplete'
        WHEN isodow(d.date) > 5 THEN 'weekend'
        WHEN usual_weekend <= 0.9::DOUBLE * usual_weekday
            AND d.n_people < (usual_weekday + usual_weekend) / 2 THEN 'holiday'
        ELSE 'workday'
    END AS day_type
FROM judged d JOIN judged e ON e.date BETWEEN d.date - 14 AND d.date + 14
GROUP BY d.date, d.n_people, d.n_hours, d.complete
