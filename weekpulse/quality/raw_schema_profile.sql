WITH RECURSIVE members AS (
    SELECT line_id, ingest_date, NULL::VARCHAR AS path, doc AS value
    FROM parsed_lines
    WHERE doc IS NOT NULL
    UNION ALL
    SELECT line_id, ingest_date, concat_ws('.', path, entry.key), entry.value
    FROM (
        SELECT *, unnest(map_entries(value::MAP(VARCHAR, JSON))) AS entry
        FROM members
        WHERE json_type(value) = 'OBJECT'
    )
)
SELECT path,
    CASE coalesce(json_type(value), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type,
    count(DISTINCT line_id) AS n_lines, min(ingest_date) AS first_day, max(ingest_date) AS last_day
FROM members
WHERE path IS NOT NULL
GROUP BY ALL
