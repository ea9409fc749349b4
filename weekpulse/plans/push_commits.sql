WITH elements AS (
    SELECT * EXCLUDE (commits), unnest(commits) AS element,
        (generate_subscripts(commits, 1) - 1)::INT AS position
    FROM (SELECT *, doc -> '$.payload.commits[*]' AS commits FROM parsed_lines)
    WHERE created_at IS NOT NULL AND event_type = 'PushEvent'
        AND json_type(doc, '$.payload.commits') = 'ARRAY'
), mentions AS (
    SELECT *, element ->> '$.sha' AS sha FROM elements WHERE json_type(element, '$.sha') = 'VARCHAR'
)
SELECT repo_name, sha, count(*) OVER (PARTITION BY repo_name, sha) AS n_mentions, position,
    element ->> '$.message' AS message, id AS event_id, created_at, actor_login, is_bot,
    doc ->> '$.payload.ref' AS ref,
    CASE WHEN json_type(doc, '$.payload.signed') = 'BOOLEAN'
        THEN (doc ->> '$.payload.signed') = 'true' END AS signed,
    date
FROM mentions
QUALIFY row_number() OVER (PARTITION BY repo_name, sha ORDER BY created_at, line_id, position) = 1
