WITH g AS (
    SELECT date, hour_ts, event_type, is_bot, count(*) AS n, sum(event_count) AS events
    FROM gold_counts GROUP BY ALL
), f AS (
    SELECT date, hour_ts, event_type, is_bot, count(*) AS n, sum(event_count) AS events
    FROM fact_event_counts GROUP BY ALL
), cells AS (
    SELECT date, g.n AS g_n, f.n AS f_n, g.events AS g_events, f.events AS f_events
    FROM g FULL JOIN f USING (date, hour_ts, event_type, is_bot)
), days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM gold_counts
)
SELECT date,
    coalesce(sum(g_n), 0)::BIGINT AS gold_rows, coalesce(sum(f_n), 0)::BIGINT AS fact_rows,
    coalesce(sum(g_events), 0)::BIGINT AS gold_events,
    coalesce(sum(f_events), 0)::BIGINT AS fact_events,
    count(g_n) FILTER (f_n IS NULL) AS n_missing,
    count(f_n) FILTER (g_n IS NULL) AS n_extra,
    count(*) FILTER (g_events <> f_events) AS n_different,
    n_missing + n_extra + n_different = 0 AND gold_rows = fact_rows AS in_sync
FROM days LEFT JOIN cells USING (date)
GROUP BY date
